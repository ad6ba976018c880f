"""Documents that contain tests of a benchmark, found by greedy string tiling.

Runs of five words that a document shares with a test are seeds. The longest common run
that overlaps no earlier one becomes a tile, again and again, and a test counts as contained
when the tiles cover enough of its words. The order of the tiles doesn't matter, so a passage
with its sentences in another order is found too. A test of fewer than five words is its own
only seed, and counts as contained where all its words follow each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.texts import shingles, slices, word_hashes
from tallyback.sources.store import stored

SHORTEST_TILE = 5
COVERAGE = 0.5
#: The filter of seeds has 2 ** FILTER_BITS places, whatever the size of the benchmark.
FILTER_BITS = 24
TESTS = "item_id long, words binary, size int, seeds array<long>"
SHARED = "doc_id long, text_key long, words binary, seeds array<long>"
FOUND = "doc_id long, text_key long, item_id long, coverage double, n_tiles long, longest_tile long"


#: Characters of scripts written without spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without case and punctuation, and the texts' offsets."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    plain = pc.replace_substring_regex(lowered, r"[^\pL\pN\s]+", "")
    return word_hashes(pc.replace_substring_regex(plain, UNSPACED, r" \1 "))


def windows(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of exactly `size` words, and their offsets."""
    runs, run_ends = shingles(words, ends, size)
    short = np.repeat(np.diff(ends) < size, np.diff(run_ends))
    counts = np.where(np.diff(ends) < size, 0, np.diff(run_ends))
    return runs[~short], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def test_seeds(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Words of each test and its runs of `size` words, or of all its words if it has fewer."""
    for piece in slices(batches, "text"):
        words, ends = plain_words(piece["text"])
        sizes = np.minimum(np.diff(ends), size)
        seeds = [np.zeros(0, np.int64)] * piece.num_rows
        for n in np.unique(sizes[sizes > 0]).tolist():
            runs, run_ends = windows(words, ends, n)
            for k in np.flatnonzero(sizes == n):
                seeds[k] = np.unique(runs[run_ends[k] : run_ends[k + 1]]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                piece["item_id"],
                pa.array([words[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                pa.array(sizes, pa.int32()),
                pa.array(seeds, pa.list_(pa.int64())),
            ],
            ["item_id", "words", "size", "seeds"],
        )


def shared_runs(batches: Iterable[pa.RecordBatch], sizes: list[int], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The seeds of each document, of any of the sizes, that pass the filter, and the words under them.

    Words that follow no others in the document are set apart by a zero.
    """
    for piece in slices(batches, "text"):
        words, ends = plain_words(piece["text"])
        hits = [np.zeros((4, 0), np.int64)]  # row, first word, size and hash
        for size in sizes:
            runs, run_ends = windows(words, ends, size)
            place = (runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            at = np.flatnonzero(places[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            row = np.searchsorted(run_ends, at, side="right") - 1
            hits.append(np.stack([row, at - run_ends[row] + ends[row], np.full(len(at), size), runs[at].view(np.int64)]))
        every = np.concatenate(hits, axis=1)
        every = every[:, np.argsort(every[0], kind="stable")]
        found, starts = np.unique(every[0], return_index=True)
        texts, seeds = [], []
        for _, start, size, seed in np.split(every, starts[1:], axis=1) if len(found) else ():
            covered = np.unique(start[:, None] + np.minimum(np.arange(size.max()), size[:, None] - 1))
            breaks = np.flatnonzero(np.diff(covered) > 1) + 1
            texts.append(np.insert(words[covered], breaks, 0).tobytes())
            seeds.append(np.unique(seed))
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"].take(pa.array(found)), piece["text_key"].take(pa.array(found)), pa.array(texts, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "words", "seeds"],
        )


def seed_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's places that a task's seeds take, each once."""
    taken = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        taken[batch["seeds"].flatten().to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(taken), pa.int64())], ["place"])


def telling_seeds(batches: Iterable[pa.RecordBatch], coverage: float) -> Iterator[pa.RecordBatch]:
    """The seeds of each test of which a document must share one to reach the coverage.

    The seeds found in most documents are left out, as long as all of them together cover too
    few words of the test. A phrase that many tests and documents share thus makes no pairs.
    """
    for batch in batches:
        tests, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, text, size, found in zip(*(batch[c].to_pylist() for c in ("test_key", "words", "size", "found")), strict=True):
            words, documents = np.frombuffer(text, np.uint64), dict(found)
            seeds, at = np.unique(windows(words, np.array([0, len(words)]), size)[0].view(np.int64), return_inverse=True)
            spread = np.array([documents.get(seed, 0) for seed in seeds.tolist()])
            rank = np.empty(len(seeds), np.int64)
            rank[np.lexsort((seeds, -spread))] = np.arange(len(seeds))
            covered = np.full(len(words), len(seeds))  # by the seeds up to this rank
            for k in range(size):
                part = covered[k : k + len(at)]
                np.minimum(part, rank[at], out=part)
            enough = min(max(math.ceil(coverage * len(words) - 1e-9), 1), len(words))
            telling = seeds[(rank >= np.sort(covered)[enough - 1]) & (spread > 0)]
            kept.append(telling)
            tests.append(np.full(len(telling), key))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tests)), pa.array(np.concatenate(kept))], ["test_key", "seed"])


def tiles(document: np.ndarray, test: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (start in document, start in test, length), longest first.

    Zeros in the document match nothing. Of equally long runs, the first in the test and then
    in the document is taken first.
    """
    free_document, free_test, found = document != 0, np.ones(len(test), bool), []
    while True:
        starts: dict[int, list[int]] = {}
        keys = rolling(document, free_document, shortest)
        for at, key in keys:
            starts.setdefault(key, []).append(at)
        longest, matches = shortest, []
        for at, key in rolling(test, free_test, shortest):
            for other in starts.get(key, ()):
                most = min(len(test) - at, len(document) - other)
                same = (test[at : at + most] == document[other : other + most]) & free_test[at : at + most] & free_document[other : other + most]
                length = most if same.all() else int(same.argmin())
                if length > longest:
                    longest, matches = length, []
                if length == longest:
                    matches.append((other, at))
        if not matches:
            return found
        for other, at in matches:
            if free_document[other : other + longest].all() and free_test[at : at + longest].all():
                free_document[other : other + longest] = free_test[at : at + longest] = False
                found.append((other, at, longest))


def rolling(words: np.ndarray, free: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of each run of `size` free words."""
    modulus, base = (1 << 61) - 1, 1_000_003
    lead, value, run = pow(base, size, modulus), 0, 0
    values = words.tolist()
    for k, word in enumerate(values):
        if not free[k]:
            value = run = 0
            continue
        value, run = (value * base + word) % modulus, run + 1
        if run > size:
            value = (value - values[k - size] * lead) % modulus
        if run >= size:
            yield k - size + 1, value


def coverages(batches: Iterable[pa.RecordBatch], shortest: int, coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            test = np.frombuffer(r["test"], np.uint64)
            found = tiles(np.frombuffer(r["words"], np.uint64), test, min(shortest, len(test)))
            share = sum(length for *_, length in found) / len(test)
            if share >= coverage:
                rows.append((r["doc_id"], r["text_key"], r["item_id"], share, len(found), found[0][2]))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64()] * 3 + [pa.float64()] + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "text_key", "item_id", "coverage", "n_tiles", "longest_tile"]
        )


def contained_tests(documents: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_TILE, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a test of which tiles cover at least the share `coverage`.

    Returns doc_id, text_key (xxhash64 of the text), item_id, coverage, n_tiles and
    longest_tile. Case and punctuation are ignored. Null or empty texts match nothing. A test of
    fewer than `shortest` words is contained where all of them follow each other. Repeated documents each have their rows, repeated
    tests count once, and a null doc_id or item_id is kept as it is. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    tests = stored(items.mapInArrow(partial(test_seeds, size=shortest), TESTS).where("size(seeds) > 0").withColumn("test_key", F.monotonically_increasing_id()))
    places = np.zeros(1 << FILTER_BITS, bool)  # at most so many rows are collected
    taken = tests.select("seeds").mapInArrow(seed_places, "place long").distinct().toArrow()["place"].to_numpy()
    places[taken] = True
    sizes = sorted(r["size"] for r in tests.select("size").distinct().collect())  # `shortest` rows at most
    packed = spark.sparkContext.broadcast(np.packbits(places, bitorder="little"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shared_runs(batches, sizes, packed.value)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = stored(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(search, SHARED).withColumn("row", F.monotonically_increasing_id()))
    seeded = shared.select("row", F.explode("seeds").alias("seed"))
    spread = tests.select("test_key", F.explode("seeds").alias("seed")).join(seeded.groupBy("seed").agg(F.count("*").alias("n")), "seed")
    found = spread.groupBy("test_key").agg(F.map_from_entries(F.collect_list(F.struct("seed", "n"))).alias("found"))
    asked = tests.join(found, "test_key").select("test_key", "words", "size", "found")
    seeds = stored(asked.mapInArrow(partial(telling_seeds, coverage=coverage), "test_key long, seed long"))
    pairs = seeded.join(seeds, "seed").select("row", "test_key").distinct()
    both = pairs.join(shared.drop("seeds"), "row").join(tests.select("test_key", "item_id", F.col("words").alias("test")), "test_key")
    return both.select("doc_id", "text_key", "item_id", "words", "test").mapInArrow(partial(coverages, shortest=shortest, coverage=coverage), FOUND)


def without_tests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test of the benchmark."""
    found = contained_tests(documents, benchmark).select("text_key").distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == found["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain tests of the benchmark, with the share of each test found."""
    return contained_tests(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("text_key")
