"""Quality score of texts: an additive model of lookup tables over measures and their pairs.

Each measure of a text (its share of capitals, of repeated words and so on) is cut into
bins, and has a table with one number for each bin. Pairs of measures that explain what is
left have tables over both. A score is the sum of the numbers that a text's bins select.
The tables are sums of shallow trees, fitted in turn to each measure, a small step at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.labelled import held_out, training_rows
from tallyback.llm.texts import mixed, slices, split_words

TRAINING_ROWS = 20_000
ACCEPTED = 0.3
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 8
STEP, SHRINK, DEPTH = 0.2, 2.0, 2
MEASURES = (
    "log_words", "word_length", "capitals", "digits", "stops", "signs", "bars", "line_ends",
    "distinct_words", "distinct_pairs", "follows_itself", "commonest_word", "first_capital", "signed_words",
)
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!#$%&*+<=>@[]^_{}~\\/", b"|", b"\n")


def measures(texts: pa.Array) -> np.ndarray:
    """MEASURES of each whole text, (texts, measures); all zero for a null or blank text."""
    texts = pc.fill_null(texts, "")
    index, distinct, ends = split_words(texts)
    rows, counts = np.repeat(np.arange(len(texts)), np.diff(ends)), np.diff(ends)
    joined = "\0".join([*texts.to_numpy(zero_copy_only=False), ""]).encode()
    octets = np.frombuffer(joined, np.uint8)
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)])
    kinds = np.zeros(256, np.uint8)
    for k, kind in enumerate(KINDS, 1):
        kinds[list(kind)] = k
    found = kinds[octets]
    shares = [np.add.reduceat(found == k, bounds[:-1], dtype=np.int64) if len(texts) else counts for k in range(1, len(KINDS) + 1)]

    def distinct_in_rows(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of different keys in each row, and occurrences of its commonest."""
        order = np.sort(of.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
        starts = np.flatnonzero(np.diff(order, prepend=np.uint64(2**64 - 1)))
        row, most = (order[starts] >> np.uint64(40)).astype(np.int64), np.zeros(len(texts), np.int64)
        np.maximum.at(most, row, np.diff(starts, append=len(order)))
        return np.bincount(row, minlength=len(texts)), most

    keys = mixed(index.astype(np.uint64) + np.uint64(1))
    words, commonest = distinct_in_rows(keys, rows)
    within = rows[1:] == rows[:-1]
    pairs, _ = distinct_in_rows(mixed(keys[:-1] * np.uint64(3) + keys[1:])[within], rows[1:][within])
    again = np.bincount(rows[1:][within & (index[1:] == index[:-1])], minlength=len(texts))
    capital = np.array([w[0].isupper() for w in distinct], bool)
    signed = np.array([not w[-1].isalnum() and w[-1] not in ".,;:?" for w in distinct], bool)

    def tally(flags: np.ndarray) -> np.ndarray:
        return np.bincount(rows[flags[index]], minlength=len(texts))

    size, length = np.maximum(counts, 1), np.maximum(np.diff(bounds) - 1, 1)
    table = [np.log1p(counts), length / size, *(s / length for s in shares[:5]), shares[5] / size]
    table += [words / size, pairs / np.maximum(counts - 1, 1), again / size, commonest / size, tally(capital) / size, tally(signed) / size]
    return np.column_stack(table) * (counts > 0)[:, None]


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, float]:
    """Values of a shallow tree over a grid of bins, and its gain.

    slope and weight are the sums of the loss's first and second derivatives in each bin. A
    split cuts the grid along one axis where that lowers the loss most.
    """
    total, mass = slope.sum(), weight.sum()
    own = total**2 / (mass + SHRINK)
    values, best = np.full(slope.shape, -total / (mass + SHRINK)), (1e-9, None)
    for axis in range(slope.ndim) if depth else ():
        others = tuple(k for k in range(slope.ndim) if k != axis)
        left, left_mass = np.cumsum(slope.sum(axis=others))[:-1], np.cumsum(weight.sum(axis=others))[:-1]
        gains = left**2 / (left_mass + SHRINK) + (total - left) ** 2 / (mass - left_mass + SHRINK) - own
        if len(gains) and gains.max() > best[0]:
            best = (gains.max(), (axis, int(gains.argmax()) + 1))
    if not best[1]:
        return values, 0.0
    (axis, at), gain = best[1], best[0]
    for part in (slice(None, at), slice(at, None)):
        where = (slice(None),) * axis + (part,)
        values[where], more = tree(slope[where], weight[where], depth - 1)
        gain += more
    return values, gain


@dataclass
class QualityModel:
    """A constant, and tables by the measures' bins: one for each measure, and for some pairs."""

    edges: list[np.ndarray]
    constant: float
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, table: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, table[:, k], side="right") for k, e in enumerate(self.edges)])

    def sums(self, bins: np.ndarray) -> np.ndarray:
        coarse = bins * PAIR_BINS // BINS
        out = np.full(len(bins), self.constant)
        for k, values in enumerate(self.single):
            out += values[bins[:, k]]
        for (a, b), values in self.pairs.items():
            out += values[coarse[:, a], coarse[:, b]]
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.sums(self.bins(measures(texts)))))


def fit_tables(table: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the tables to measures (rows, measures) and labels 0 or 1."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    base = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel([np.quantile(column, quantiles) if len(good) else np.zeros(BINS - 1) for column in table.T], float(np.log(base / (1 - base))))
    model.single = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(table)
    coarse, sums = bins * PAIR_BINS // BINS, model.sums(bins)

    def grid(places: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-sums))
        return tuple(np.bincount(places, w, minlength=int(np.prod(shape))).reshape(shape) for w in (chance - good, chance * (1 - chance)))

    for _ in range(ROUNDS):
        for k, values in enumerate(model.single):
            step = STEP * tree(*grid(bins[:, k], (BINS,)))[0]
            values += step
            sums += step[bins[:, k]]
    flat = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(table.shape[1]), 2)}
    gains = {pair: tree(*grid(places, (PAIR_BINS, PAIR_BINS)))[1] for pair, places in flat.items()}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for pair, values in model.pairs.items():
            step = STEP * tree(*grid(flat[pair], (PAIR_BINS, PAIR_BINS)))[0]
            values += step
            sums += step.reshape(-1)[flat[pair]]
    return model


def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([pa.array(list(measures(piece["text"])), pa.list_(pa.float64())), piece["quality"]], ["measures", "quality"])


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `most` labelled documents, without the held-out ids.

    Without labels every text scores a half.
    """
    rows = training_rows(documents, labels, "quality", most).mapInArrow(measured, "measures array<double>, quality int").toArrow()
    table = rows["measures"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    return fit_tables(table, rows["quality"].to_numpy())


def quality_of(model: QualityModel, text: Column) -> Column:
    """The score of a text column: near 1 for good texts."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces = slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
            yield pa.array(np.concatenate([np.zeros(0), *(model.scores(p["text"]) for p in pieces)]))

    return score(text.cast("string"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ACCEPTED."""
    return documents.where(quality_of(fit_quality(documents, labels), documents["text"]) >= ACCEPTED)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from the fit."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_of(fit_quality(documents, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
