"""Near-duplicate documents by compressed minimum-hash registers.

A document's set of word shingles is hashed once. Each of 256 buckets of the hash range
keeps the smallest hash in it, compressed to its number of leading zeros and the ten bits
that follow them. Documents that agree on all registers of some band become candidates,
registers estimate their similarity, and full shingle sets confirm every link.

Identical sets are one class, of which one member takes part in the search. Candidates are
sought in two passes, so that large groups of near copies don't need all their pairs. First
each document is compared with one other: of the first documents of its bands' groups, the one
that it shares most bands with, which is often the original of its copies. Then only members of
a group that are not yet connected are compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.texts import mixed, shingles, slices, word_hashes
from tallyback.operators.components import components
from tallyback.operators.groups import join_groups
from tallyback.sources.store import stored

SHINGLE = 5
SIMILARITY = 85  # per cent
REGISTERS = 256
#: Highest chance that two sets just as similar as wanted agree on no band.
MISSED = 1e-4
MANTISSA_BITS = 10
#: Estimates so many standard deviations below the wanted similarity still go to the exact check.
MARGIN = 4.5
#: Sets smaller than this give too few different hashes for an estimate.
FEW = 128
BLOCK_ROWS = 512
SKETCH = "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"


def probes(count: int) -> np.ndarray:
    """For each bucket, the order in which an empty one looks at the others."""
    order = mixed(np.arange(count * count, dtype=np.uint64)).reshape(count, count)
    return np.argsort(order, axis=1)


def registers_of(sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compressed registers of each row's ascending distinct hashes, (rows, REGISTERS) uint16.

    An empty bucket borrows from the first filled one in an order that is the same for all
    documents, which keeps the chance of equal registers at the sets' similarity.
    """
    rows = len(ends) - 1
    bits = np.uint64(REGISTERS.bit_length() - 1)
    place = np.repeat(np.arange(rows), np.diff(ends)) * REGISTERS + (sets >> (np.uint64(64) - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    rest = (sets[first] << bits) | np.uint64(1)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1].clip(1, 64)
    tail = (rest << zeros.astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    found = np.zeros(rows * REGISTERS, np.uint16)
    filled = np.zeros(rows * REGISTERS, bool)
    found[place[first]] = (zeros << MANTISSA_BITS) + tail.astype(np.int64)
    filled[place[first]] = True
    out, order = found.copy(), probes(REGISTERS)
    empty = np.flatnonzero(~filled & np.repeat(np.diff(ends) > 0, REGISTERS))
    for step in range(REGISTERS):
        if not len(empty):
            break
        source = empty // REGISTERS * REGISTERS + order[empty % REGISTERS, step]
        hit = filled[source]
        out[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    return out.reshape(rows, REGISTERS)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the texts' offsets."""
    hashes, ends = shingles(*word_hashes(texts), SHINGLE)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate([*sets, hashes[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        sets, ends = shingle_sets(piece["text"])
        found = registers_of(sets, ends)
        full = np.diff(ends) > 0
        keys = [xxhash.xxh3_128_digest(sets[a:b]) if b > a else None for a, b in zip(ends[:-1], ends[1:], strict=True)]
        packed = [r.tobytes() if f else None for r, f in zip(found, full, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], piece["text_key"], pa.array(np.diff(ends)), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "registers"],
        )


def band_size(similarity: int) -> int:
    """The most registers that a band can have without missing more than MISSED of the pairs."""
    fitting = (n for n in range(REGISTERS, 0, -1) if (1 - (similarity / 100) ** n) ** (REGISTERS // n) <= MISSED)
    return next(fitting, 1)


def by_band(registers: np.ndarray, size: int) -> np.ndarray:
    """Each row's registers in bands of `size`, without those left over."""
    return registers[:, : REGISTERS // size * size].reshape(len(registers), -1, size)


def bands(batches: Iterable[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """One row for each document and band, with a hash of the band's registers."""
    size = band_size(similarity)
    count = REGISTERS // size
    for batch in batches:
        if not batch.num_rows:
            continue
        found = by_band(np.stack([np.frombuffer(r.as_buffer(), np.uint16) for r in batch["registers"]]).astype(np.uint64), size)
        keys = np.tile(np.arange(1, count + 1, dtype=np.uint64), (len(found), 1))
        for k in range(size):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.reshape(-1).view(np.int64)),
                pa.array(np.tile(np.arange(count, dtype=np.int32), len(found))),
                pa.array(np.repeat(batch["node"].to_numpy(), count)),
            ],
            ["key", "band", "node"],
        )


def estimated(same: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less those that compression makes equal."""
    chance = 2.0**-MANTISSA_BITS / 3
    return (same - chance) / (1 - chance)


def worth_checking(similar: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: int) -> np.ndarray:
    """Pairs that the registers and the sets' sizes leave possible."""
    low, high = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    wanted = similarity / 100
    return ((similar >= wanted - MARGIN * (wanted * (1 - wanted) / REGISTERS) ** 0.5) | (low < FEW)) & (100 * low >= similarity * high)


def likely_pairs(batches: Iterable[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Of the pairs (a, b) with both registers, those worth an exact check."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = (np.stack([np.frombuffer(r.as_buffer(), np.uint16) for r in batch[c]]) for c in ("registers_a", "registers_b"))
        keep = worth_checking(estimated((one == two).mean(axis=1)), batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), similarity)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def pairs_of_blocks(batches: Iterable[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Likely pairs between two blocks of a band's group that aren't connected yet.

    A pair is reported for the first band on which its registers agree, so only once.
    """
    size = band_size(similarity)
    for batch in batches:
        for row in batch.to_pylist():
            one, two = row["one"], row["two"]
            (nodes, parts, sizes, regs), (nodes2, parts2, sizes2, regs2) = (
                (
                    np.array([x["node"] for x in side]),
                    np.array([x["component"] for x in side]),
                    np.array([x["n_shingles"] for x in side]),
                    np.stack([np.frombuffer(x["registers"], np.uint16) for x in side]),
                )
                for side in (one, two)
            )
            found_a, found_b = [], []
            for k in range(len(nodes)):
                equal = regs2 == regs[k]
                band = by_band(equal, size).all(axis=2).argmax(axis=1)
                keep = worth_checking(estimated(equal.mean(axis=1)), sizes[k], sizes2, similarity)
                keep &= (parts2 != parts[k]) & (band == row["band"])
                if row["salt_one"] == row["salt_two"]:
                    keep &= nodes2 > nodes[k]
                found_b.append(nodes2[keep])
                found_a.append(np.full(len(found_b[-1]), nodes[k]))
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def confirmed(batches: Iterable[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Of the pairs with both texts, those whose full sets are similar enough."""
    for piece in slices(batches, "text_b"):
        (sets, ends), (sets2, ends2) = shingle_sets(piece["text_a"]), shingle_sets(piece["text_b"])
        keep = []
        for k in range(piece.num_rows):
            one, two = sets[ends[k] : ends[k + 1]], sets2[ends2[k] : ends2[k + 1]]
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(both > 0 and 100 * both >= similarity * (len(one) + len(two) - both))
        yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by shingle sets at least `similarity` per cent alike.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that a document reaches over
    links, itself included), kept (doc_id is component_id) and text_key (xxhash64 of the text)
    for each row of documents.
    Words are runs without ASCII white space, A-Z in lower case; a text of fewer than five words
    is one shingle, and a null, empty or blank text has none and is linked with nothing. A row
    with a null doc_id is linked with nothing, has a null component_id, and is kept. Rows that
    repeat a doc_id each get a row. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(sketch, SKETCH))
    linkable = sketches.where("doc_id is not null and set_key is not null")
    head = F.min(F.struct("doc_id", "text_key", "n_shingles", "registers")).alias("head")
    classes = linkable.groupBy("set_key").agg(head, F.count("*").alias("copies")).select("set_key", "copies", "head.*").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    nodes = stored(classes.withColumn("node", F.monotonically_increasing_id()))  # numbered in the order of doc_id
    banded = nodes.select("node", "registers").mapInArrow(partial(bands, similarity=similarity), "key long, band int, node long")
    groups = banded.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(groups, "key"))

    def side(c: str) -> DataFrame:
        return nodes.select(F.col("node").alias(c), F.col("registers").alias(f"registers_{c}"), F.col("n_shingles").alias(f"size_{c}"))

    met_in_a_band = members.select("node").distinct().join(nodes.select("node", "doc_id", "text_key"), "node")
    keyed = rows.withColumn("text_key", F.xxhash64("text")).join(met_in_a_band, ["doc_id", "text_key"])
    texts = stored(keyed.groupBy("doc_id", "text_key", "node").agg(F.first("text").alias("text")).select("node", "text"))

    def check(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
        return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(partial(confirmed, similarity=similarity), "a long, b long"))

    shared = members.where("node != least").groupBy("node", "least").count()
    nearest = shared.groupBy("node").agg(F.max(F.struct("count", (-F.col("least")).alias("first"))).alias("top"))
    firsts = nearest.select((-F.col("top.first")).alias("a"), F.col("node").alias("b"))
    likely = firsts.join(side("b"), "b").join(side("a"), "a").select("a", "b", "registers_a", "registers_b", "size_a", "size_b")
    links = check(likely.mapInArrow(partial(likely_pairs, similarity=similarity), "a long, b long"))

    parts = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = stored(parts.select("key", "band", "node", "component", "n"))
    split = parts.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high and key is not null")
    apart = parts.join(split.select("key"), "key").join(nodes.select("node", "n_shingles", "registers"), "node")
    salted = apart.withColumn("salts", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).withColumn("salt", F.pmod(F.xxhash64("node"), F.col("salts")).cast("int"))
    blocks = salted.groupBy("key", "band", "salt").agg(F.collect_list(F.struct("node", "component", "n_shingles", "registers")).alias("members"))
    one = blocks.select("key", "band", F.col("salt").alias("salt_one"), F.col("members").alias("one"))
    two = blocks.select("key", F.col("salt").alias("salt_two"), F.col("members").alias("two"))
    met = one.join(two, "key").where("salt_one <= salt_two").drop("key")
    more = check(met.mapInArrow(partial(pairs_of_blocks, similarity=similarity), "a long, b long"))

    placed = nodes.select("set_key", "node", "doc_id", "copies").join(components(links.union(more)), "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")))
    lowest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("classes"))
    grouped = stored(join_groups(placed.drop("doc_id"), lowest, ["component"], "classes").select("set_key", "component_id", "copies"))
    alone = sketches.where("doc_id is null or set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_key")
    joined = join_groups(linkable.drop("registers"), grouped, ["set_key"], "copies").select("doc_id", "n_shingles", "component_id", "text_key")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return joined.union(alone).select("doc_id", "n_shingles", "component_id", kept, "text_key")


def one_of_each_group(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without those that repeat, exactly or nearly, one with a smaller doc_id.

    Of rows with the same doc_id and text, one stays.
    """
    groups = stored(near_duplicates(documents, similarity).select("doc_id", "text_key", "kept"))
    repeated = stored(groups.where("kept and doc_id is not null").groupBy("doc_id", "text_key").count().where("count > 1").drop("count"))
    gone = groups.where("not kept").select("doc_id", "text_key").distinct()

    def among(rows: DataFrame) -> Column:
        return (documents["doc_id"] == rows["doc_id"]) & (F.xxhash64(documents["text"]) == rows["text_key"])

    if repeated.isEmpty():
        return documents.join(gone, among(gone), "left_anti")
    apart = gone.union(repeated)
    once = documents.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(apart, among(apart), "left_anti").union(once)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")
