"""Toxicity of texts whose words may be disguised.

Disguises (digits for letters, stretched letters, spaces or signs between letters) are read
as noise on a channel: each seen character could stand for a few letters or none, and the
likeliest reading under a character language model is restored with Viterbi's algorithm. The
model is a table of letter sequences in all documents. It grows with them, so it is joined with
the sequences that each distinct word may need, and a word is read once for the whole corpus.
Words and their readings are then scored by how often labelled texts with them are toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.labelled import held_out, training_rows
from tallyback.llm.texts import slices, split_words
from tallyback.sources.store import stored

TRAINING_ROWS = 20_000
#: Rows at the base rate that a word's own rows are averaged with.
PRIOR_ROWS = 10
#: Letters that a sign or digit can stand for.
LOOKALIKES = dict(pair.split("=") for pair in "0=o 1=il 2=z 3=e 4=a 5=s 6=g 7=t 8=b 9=g !=il $=s +=t @=a |=il (=c €=e £=l".split())
SEPARATORS = set(" .,-_*/'~^:;|#+=")
#: Log costs of reading a sign as a letter, of dropping a sign, and of dropping a repeated letter.
AS_LETTER, DROPPED, STRETCHED = 2.0, 1.0, 1.5
#: Signs around a word. Those in LOOKALIKES can also stand for its outer letters.
EDGE = ".,!?;:*#%&$|\"'()[]@+€£"
AS_LETTERS = re.compile(r"[!$|(@+€£]*")
NO_LETTERS = "".join(c for c in EDGE if c not in LOOKALIKES)
#: Words with a digit or sign next to a letter, or with a doubled letter.
DISGUISED = re.compile(r"[^\W\d_][\d_\W]|[\d_\W][^\W\d_]|([^\W\d_])\1|^[$@]+$")
#: Three or more single characters with one space or sign between them.
SPACED = r"(?:^|\s)(?:[^\s.,;:][ .\-_*]){2,}[^\s.,;:](?:$|[\s.,;:!?])"
SPACED_RUN = re.compile(r"(?<!\S)(?:[^\s.,;:][ .\-_*]){2,}[^\s.,;:](?=$|[\s.,;:!?])")

#: Longest letter sequence that is counted, the edges of a word included.
ORDER = 5
#: A sequence is common from this share of all letters on, so there are fewer than ORDER * COMMON.
COMMON = 10_000
#: Weight of a shorter sequence's chances, in occurrences, and letters that an empty corpus could hold.
SHORTER, ALPHABET = 5, 1_000
#: Characters of disguised words that are read together.
BLOCK = 1 << 17
#: The filter of disguised words has 2 ** FILTER_BITS places, however many there are.
FILTER_BITS = 22


# ----- words ----------------------------------------------------------------------------------


def word_key(word: str) -> int:
    """64-bit hash as a signed integer, as Spark's long columns hold it."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def text_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Lower-case words of each text, and its runs of single characters as one word each.

    Words have no outer signs but those that may be letters; a word of other signs is empty.
    Returns each word's index into the distinct words, the distinct words, and the texts' offsets.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    index, distinct, ends = split_words(lowered)
    trimmed = pc.utf8_trim(pa.array(distinct, pa.string()), NO_LETTERS).dictionary_encode()
    index, distinct = trimmed.indices.to_numpy()[index].astype(np.int64), trimmed.dictionary.to_pylist()
    spaced = np.flatnonzero(pc.match_substring_regex(lowered, SPACED).to_numpy(zero_copy_only=False)).tolist()
    runs = [(row, run[0]) for row in spaced for run in SPACED_RUN.finditer(lowered[row].as_py())]
    if runs:
        places: dict[str, int] = {}
        more = [places.setdefault(run, len(distinct) + len(places)) for _, run in runs]
        rows = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(ends)), [row for row, _ in runs]])
        order = np.argsort(rows, kind="stable")
        index, distinct = np.concatenate([index, more])[order], distinct + list(places)
        ends = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return index, distinct, ends


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        index, distinct, _ = text_words(piece["text"])
        yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.string()), pa.array(np.bincount(index, minlength=len(distinct)))], ["word", "n"])


def vocabulary(documents: DataFrame) -> DataFrame:
    """Each distinct word of all documents and how often it occurs."""
    rows = documents.select(F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


# ----- letters --------------------------------------------------------------------------------


@dataclass(frozen=True)
class Letters:
    """How often each sequence of up to ORDER letters occurs in all documents.

    `common` holds the common ones, and the number of all letters under the empty sequence.
    """

    sequences: DataFrame
    common: dict[str, int]


def count_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of letters in words without signs; a space stands for the edges of a word."""
    for piece in slices(batches, "word", 1 << 20):
        counts: Counter[str] = Counter()
        for word, n in zip(piece["word"].to_pylist(), piece["n"].to_pylist(), strict=True):
            bare = word.strip(EDGE)
            if bare.isalpha():
                padded = f" {bare} "
                for end in range(2, len(padded) + 1):
                    for start in range(max(0, end - ORDER), end):
                        counts[padded[start:end]] += n
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["sequence", "n"])


def letter_model(words: DataFrame) -> Letters:
    """The character language model of a vocabulary."""
    sequences = stored(words.mapInArrow(count_sequences, "sequence string, n long").groupBy("sequence").agg(F.sum("n").alias("n")))
    total = sequences.where(F.length("sequence") == 1).agg(F.sum("n")).first()[0] or 0
    common = sequences.where(F.col("n") * COMMON > total).collect()  # fewer than ORDER * COMMON rows
    return Letters(sequences, {"": total} | {r["sequence"]: r["n"] for r in common})


def letter_costs(counts: dict[str, int]) -> Callable[[str, str], float]:
    """The cost (negative log chance) of a letter after others.

    Chances after a long sequence are averaged with those after its shorter ends.
    """

    @cache
    def cost(before: str, letter: str) -> float:
        chance = 1 / ALPHABET
        for start in range(len(before), -1, -1):
            known = before[start:]
            chance = (counts.get(known + letter, 0) + SHORTER * chance) / (counts.get(known, 0) + SHORTER)
        return -math.log(chance)

    return cost


# ----- disguised words ------------------------------------------------------------------------

def outer_letters(signs: str) -> set[str]:
    """Beginnings of the signs after a word that may be letters of it.

    Runs of equal signs stay whole. None, the first, all but the last, or all can be letters.
    """
    ends = [run.end() for run in re.finditer(r"(.)\1*", AS_LETTERS.match(signs)[0])]
    return {signs[:end] for end in (0, *ends[:1], *ends[-2:])}


def spellings(word: str) -> set[str]:
    """The word without the signs around it, and with those that can stand for its outer letters."""
    bare = word.strip(EDGE)
    if not bare:
        return {word}
    before, after = word[: word.index(bare)], word[word.index(bare) + len(bare) :]
    return {a[::-1] + bare + b for a in outer_letters(before[::-1]) for b in outer_letters(after)}


def disguises(word: str) -> list[tuple[str, bool]]:
    """Spellings of a word to be read, and whether signs at their ends can be letters."""
    found = [(s, True) for s in spellings(word) if DISGUISED.search(s)] if " " not in word else []
    if SPACED_RUN.fullmatch(word):  # also without the signs between the characters
        found += [(word, False), *((s, True) for s in spellings(word[::2]) if DISGUISED.search(s))]
    return found


def lattice(seen: str, spelled: bool) -> Iterator[list[tuple[str, float]]]:
    """What each character can stand for, and the costs: a letter, the end of a word, or nothing."""
    start, end = (len(seen) - len(seen.lstrip(EDGE)), len(seen.rstrip(EDGE))) if spelled else (0, len(seen))
    for k, char in enumerate(seen):
        readings = [(letter, AS_LETTER) for letter in LOOKALIKES.get(char, "")]
        if char.isalpha():
            readings.append((char, 0.0))
            if k and seen[k - 1] == char:
                readings.append(("", STRETCHED if k > 1 and seen[k - 2] == char else 3 * STRETCHED))
        elif not readings or start <= k < end:
            readings.append((" ", DROPPED))
            if char in SEPARATORS or not readings[:-1]:
                readings.append(("", DROPPED))
        yield readings


def following(before: str, letter: str) -> str:
    """The letters that matter for the next one."""
    return " " if letter == " " else (before + letter)[1 - ORDER :]


def restored(seen: str, cost: Callable[[str, str], float], spelled: bool = False) -> str:
    """The likeliest reading of lower-case characters, by Viterbi's algorithm.

    A state is the last letters read; each keeps its cheapest reading. If `spelled`, signs at the
    ends are read as letters where they can be.
    """
    states: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
    for readings in lattice(seen, spelled):
        after: dict[str, tuple[float, tuple]] = {}
        for before, (total, read) in states.items():
            for letter, price in readings:
                if not letter or letter == before == " ":
                    state, new = before, (total + price, read)
                else:
                    state, new = following(before, letter), (total + price + cost(before, letter), (read, letter))
                if state not in after or new[0] < after[state][0]:
                    after[state] = new
        states = after
    read = min((total + (cost(before, " ") if before != " " else 0), k, read) for k, (before, (total, read)) in enumerate(states.items()))[2]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def needed(seen: str, spelled: bool) -> set[str]:
    """The longest letter sequences that can matter when the characters are read."""
    states, found = {" "}, set()
    for readings in lattice(seen, spelled):
        after = set()
        for before in states:
            for letter, _ in readings:
                if not letter or letter == before == " ":
                    after.add(before)
                else:
                    found.add(before + letter)
                    after.add(following(before, letter))
        states = after
    return found | {before + " " for before in states if before != " "}


def shorter(sequences: set[str]) -> set[str]:
    """The sequences with all their ends, and what comes before the last letter of each."""
    ends = {s[k:] for s in sequences for k in range(len(s))}
    return ends | {s[:-1] for s in ends if len(s) > 1}


def word_readings(words: DataFrame, letters: Letters) -> DataFrame:
    """Disguised words (their hashes) and the hashes of the words they are restored to.

    Words that are only restored to themselves have no row. Blocks of words ask together for the
    counts of the letter sequences they need.
    """
    common = words.sparkSession.sparkContext.broadcast(letters.common)

    def block(asking: list[str], sequences: set[str]) -> pa.RecordBatch:
        rare = [s for s in shorter(sequences) if s not in common.value]
        return pa.RecordBatch.from_arrays([pa.array([asking], pa.list_(pa.string())), pa.array([rare], pa.list_(pa.string()))], ["words", "sequences"])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, sequences, size = [], set(), 0
        for piece in slices(batches, "word", BLOCK):
            for word in piece["word"].to_pylist():
                if found := disguises(word):
                    asking.append(word)
                    sequences.update(*(needed(*one) for one in found))
                    size += len(word)
                    if size > BLOCK:
                        yield block(asking, sequences)
                        asking, sequences, size = [], set(), 0
        yield block(asking, sequences)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                counts = dict(zip(*((batch[c][k].as_py() or ()) for c in ("rare", "n")), strict=True))
                cost = letter_costs(common.value | counts)
                keys, found = [], []
                for word in batch["words"][k].as_py():
                    others = {w for d in disguises(word) for w in restored(d[0], cost, d[1]).split()} - {word.strip(EDGE)}
                    if others:
                        keys.append(word_key(word))
                        found.append([word_key(w) for w in others])
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["key", "restored"])

    asked = words.select("word").mapInArrow(ask, "words array<string>, sequences array<string>")
    asked = stored(asked.withColumn("block", F.monotonically_increasing_id()))
    known = asked.select("block", F.explode("sequences").alias("sequence")).join(letters.sequences, "sequence")
    counts = known.groupBy("block").agg(F.collect_list(F.struct("sequence", "n")).alias("counts"))
    blocks = asked.join(counts, "block", "left").select("words", F.col("counts.sequence").alias("rare"), F.col("counts.n").alias("n"))
    return stored(blocks.mapInArrow(read, "key long, restored array<long>"))


def filter_of(keys: DataFrame) -> np.ndarray:
    """Which places of the filter the column `key` takes; 2 ** FILTER_BITS rows are collected at most."""
    places = np.zeros(1 << FILTER_BITS, bool)
    places[keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    return places


def keys_and_hits(texts: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hashes of each text's distinct words without outer signs, the texts' offsets, and the
    hashes of whole words that pass the filter."""
    index, distinct, ends = text_words(texts)
    bare = np.fromiter((word_key(w.strip(EDGE)) for w in distinct), np.int64, len(distinct))
    whole = np.fromiter((word_key(w) for w in distinct), np.int64, len(distinct))
    size = max(len(distinct), 1)
    found = np.unique(np.repeat(np.arange(len(texts)), np.diff(ends)) * size + index)
    rows, words = found // size, found % size
    passing = places[whole.view(np.uint64) >> np.uint64(64 - FILTER_BITS)][words]
    starts = np.arange(len(texts) + 1)
    hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[passing], starts), pa.int32()), pa.array(whole[words[passing]]))
    return bare[words], np.searchsorted(rows, starts), hits


# ----- judgement ------------------------------------------------------------------------------


def lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a column of lists."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)


def largest(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The largest value of each row, 0 for a row without any."""
    return np.where(np.diff(ends) > 0, np.maximum.reduceat(np.append(values, 0), ends[:-1]), 0)


def label_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each half of the labelled texts and each word, texts with it and toxic ones.

    A null word has all texts.
    """
    for batch in batches:
        keys, ends = lists(batch["keys"])
        halves, toxic = batch["half"].to_numpy(), batch["toxic"].to_numpy()
        of, bad = np.repeat(halves, np.diff(ends)), np.repeat(toxic, np.diff(ends))
        for half in (0, 1):
            words, code = np.unique(keys[of == half], return_inverse=True)
            texts, toxic_texts = np.bincount(code, minlength=len(words)), np.bincount(code, bad[of == half], len(words))
            every = halves == half
            columns = [np.full(len(words) + 1, half), np.append(texts, every.sum()), np.append(toxic_texts, toxic[every].sum())]
            word = pa.array(np.append(words, 0), mask=np.arange(len(words) + 1) == len(words))
            half_of, n, toxic_n = (pa.array(c.astype(np.int64)) for c in columns)
            yield pa.RecordBatch.from_arrays([half_of, word, n, toxic_n], ["half", "word", "n", "toxic"])


def rising(values: np.ndarray, labels: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 as a function of value that never falls: points to interpolate between.

    Neighbouring groups are merged until their shares rise. Each group is averaged with one
    row at the base rate.
    """
    order = np.argsort(values, kind="stable")
    groups: list[list[float]] = []  # sum of values, of labels, rows
    for value, label in zip(values[order].tolist(), labels[order].tolist(), strict=True):
        groups.append([value, label, 1])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [x + y for x, y in zip(groups[-1], last, strict=True)]
    sums, good, rows = np.array(groups).reshape(-1, 3).T
    return sums / rows, np.maximum.accumulate((good + base) / (rows + 1))


@dataclass(frozen=True)
class Chances:
    """For each half of the labelled texts, the words of toxic ones (their hashes, ascending), the
    chances of a text with such a word to be toxic, and what a text's largest chance meant in the
    other half. All other words have no chance."""

    words: list[np.ndarray]
    chances: list[np.ndarray]
    meaning: list[tuple[np.ndarray, np.ndarray]]
    base: float

    def evidence(self, keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The largest chance of each row's words, by either half."""
        found = []
        for words, chances in zip(self.words, self.chances, strict=True):
            at = np.searchsorted(words, keys)
            known = np.append(words, 0)[at] == keys
            found.append(largest(np.where(known, np.append(chances, 0)[at], 0), ends))
        return np.stack(found)


@dataclass(frozen=True)
class ToxicityModel:
    """The letters of all documents, their disguised words with what these are restored to, and
    what words say about a text."""

    letters: Letters
    readings: DataFrame
    chances: Chances


def labelled_words(rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Half, label and word hashes of each text, those of restored words included."""
    places = rows.sparkSession.sparkContext.broadcast(filter_of(readings))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            keys, ends, hits = keys_and_hits(piece["text"], places.value)
            own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays([piece["half"], piece["toxic"], own, hits], ["half", "toxic", "keys", "hits"])

    found = rows.mapInArrow(search, "half int, toxic int, keys array<long>, hits array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    more = found.select("row", F.explode("hits").alias("key")).join(readings, "key").groupBy("row").agg(F.flatten(F.collect_list("restored")).alias("more"))
    every = F.array_distinct(F.concat("keys", F.coalesce("more", F.array().cast("array<long>"))))
    return stored(found.join(more, "row", "left").select("half", "toxic", every.alias("keys")))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Letters and readings from all documents, and words' chances from at most `most` labelled ones.

    Words learned from one half of the labelled texts are tried on the other, which shows how
    far their chances can be trusted. Equal texts count once. Without labels every text scores
    the base rate of a half.
    """
    words = vocabulary(documents)
    letters = letter_model(words)
    readings = word_readings(words, letters)
    rows = training_rows(documents, labels, "toxic", most).dropDuplicates()
    rows = labelled_words(rows.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), readings)
    sums = rows.mapInArrow(label_counts, "half long, word long, n long, toxic long").groupBy("half", "word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    found = sums.where("toxic > 0 or word is null").toArrow()  # words of `most` texts at most
    half, n, toxic = (found[c].to_numpy() for c in ("half", "n", "toxic"))
    every = found["word"].is_null().to_numpy()
    base = float((toxic[every].sum() + 1) / (n[every].sum() + 2))
    keys = found["word"].fill_null(0).to_numpy()
    known, chances = [], []
    for k in (0, 1):
        own = np.flatnonzero((half == k) & ~every)
        own = own[np.argsort(keys[own])]
        known.append(keys[own])
        chances.append((toxic[own] + PRIOR_ROWS * base) / (n[own] + PRIOR_ROWS))
    flat = (np.array([0.0]), np.array([base]))
    untried = documents.sparkSession.sparkContext.broadcast(Chances(known, chances, [flat, flat], base))

    def tried(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = 1 - batch["half"].to_numpy()
            evidence = untried.value.evidence(*lists(batch["keys"]))[other, np.arange(len(other))]
            yield pa.RecordBatch.from_arrays([pa.array(other.astype(np.int32)), pa.array(evidence.astype(float)), batch["toxic"]], ["half", "evidence", "toxic"])

    trials = rows.mapInArrow(tried, "half int, evidence double, toxic int").toArrow()  # `most` rows at most
    of, evidence, labels_of = (trials[c].to_numpy() for c in ("half", "evidence", "toxic"))
    meaning = [rising(evidence[of == k], labels_of[of == k], base) if (of == k).any() else flat for k in (0, 1)]
    return ToxicityModel(letters, readings, Chances(known, chances, meaning, base))


def score_texts(documents: DataFrame, model: ToxicityModel, readings: DataFrame | None = None) -> DataFrame:
    """doc_id and score of each row; a null or blank text gets the base rate.

    `readings` are those of the documents' disguised words, if they are known already, as they
    are for the documents of the fit. A score is the mean of both halves' judgements.
    """
    if readings is None:
        readings = word_readings(vocabulary(documents), model.letters)
    context = documents.sparkSession.sparkContext
    chances = context.broadcast(model.chances)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, chances.value.evidence(*lists(batch["restored"])))], ["key", "a", "b"])

    weighed = stored(readings.mapInArrow(weigh, "key long, a double, b double").where("a > 0 or b > 0"))
    places = context.broadcast(filter_of(weighed))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            keys, ends, hits = keys_and_hits(piece["text"], places.value)
            columns = [piece["doc_id"], pa.array(np.diff(ends) > 0), *map(pa.array, chances.value.evidence(keys, ends)), hits]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "worded", "a", "b", "hits"])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = np.mean([np.interp(batch[c].to_numpy(), *points) for c, points in zip("ab", chances.value.meaning, strict=True)], axis=0)
            scores = np.where(batch["worded"].to_numpy(zero_copy_only=False), judged, chances.value.base)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(search, "doc_id long, worded boolean, a double, b double, hits array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    hits = found.select("row", F.explode("hits").alias("key")).join(weighed, "key")
    more = hits.groupBy("row").agg(F.max("a").alias("more_a"), F.max("b").alias("more_b"))
    best = [F.greatest(c, f"more_{c}").alias(c) for c in "ab"]  # nulls are passed over
    return found.join(more, "row", "left").select("doc_id", "worded", *best).mapInArrow(judge, "doc_id long, score double")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from the fit."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(documents, labels)
    scored = score_texts(documents, model, model.readings)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
