"""Documents with the same text, found over an index of all texts on shared files.

The index is an extendible hash table. A text's 64-bit key begins with the bits that name its
bucket, and a directory has the bucket of each such beginning. A bucket that gets too full is
split by one more bit; where that is more than the directory tells apart, the directory doubles.
Each bucket is a file, and belongs to one task: it puts the texts of each key in a chain and
compares their bytes, so texts that share a key by chance stay apart.

Later documents can be added. Only the buckets that their texts fall into are written again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyback.llm.texts import slices
from tallyback.operators.groups import join_groups
from tallyback.sources.parts import PART, PartedTable
from tallyback.sources.store import Store, new_folder, stored

#: Bytes of text from which a bucket is split. The directory grows by an entry for so many.
BUCKET_BYTES = 128 << 20
#: Bytes of different texts that a task holds to count their copies.
HELD_BYTES = 4 << 20
#: Bytes of text that a task reads at once.
SLICE = 1 << 20
NO_ID = 2**63 - 1
ENTRY = "key long, text string, text_sha256 string, keep_id long, copies long, n_bytes long"


def normalised(texts: pa.Array) -> pa.Array:
    """Each run of ASCII white space as one space; a null is empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"[ \t-\r]+", " ")


def key_of(text: bytes, bits: int) -> int:
    """The first `bits` bits of a text's hash, as a signed 64-bit integer."""
    key = xxhash.xxh3_64_intdigest(text) >> (64 - bits) << (64 - bits)
    return key - (1 << 64) if key >> 63 else key


def members(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each document's key, and the digest and length of its normalised text."""
    for piece in slices(batches, "text", SLICE):
        texts = [t.encode() for t in normalised(piece["text"]).to_pylist()]
        columns = [[key_of(t, bits) for t in texts], [hashlib.sha256(t).hexdigest() for t in texts], [len(t) for t in texts]]
        yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, columns)], schema=MEMBERS)


MEMBERS = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("text_sha256", pa.string()), ("n_bytes", pa.int64())])
ENTRIES = pa.schema([("key", pa.int64()), ("text", pa.string()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("copies", pa.int64()), ("n_bytes", pa.int64())])
DEALT = ENTRIES.append(pa.field(PART, pa.int64()))


def entry_batch(entries: Iterable[tuple], schema: pa.Schema = ENTRIES) -> pa.RecordBatch:
    columns = list(zip(*entries, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def distinct_texts(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The different texts of a task, with their smallest doc_id and number of copies.

    A text that occurs again and again is held to the end, so it leaves the task about once.
    """
    held: dict[str, list[int]] = {}

    def given(texts: list[str]) -> pa.RecordBatch:
        coded = [t.encode() for t in texts]
        return entry_batch((key_of(b, bits), t, hashlib.sha256(b).hexdigest(), *held.pop(t), len(b)) for t, b in zip(texts, coded, strict=True))

    size = 0
    for piece in slices(batches, "text", SLICE):
        for doc_id, text in zip(pc.fill_null(piece["doc_id"], NO_ID).to_pylist(), normalised(piece["text"]).to_pylist(), strict=True):
            known = held.get(text)
            if known:
                known[0] = min(known[0], doc_id)
                known[1] += 1
            else:
                held[text] = [doc_id, 1]
                size += len(text)
        if size > HELD_BYTES:
            yield given([t for t, (_, copies) in held.items() if copies == 1])
            size = sum(map(len, held))
            if size > HELD_BYTES // 2:
                yield given(list(held))
                size = 0
    yield given(list(held))


def chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a bucket's entries in the order of their keys, one for each different text."""
    key, chain, done, size = None, {}, [], 0
    for piece in slices(batches, "text", SLICE):
        for entry in zip(*(c.to_pylist() for c in piece.columns), strict=True):
            if entry[0] != key:
                done.extend(chain.values())
                key, chain = entry[0], {}
            known = chain.get(entry[1])
            chain[entry[1]] = (*entry[:3], min(known[3], entry[3]), known[4] + entry[4], *entry[5:]) if known else entry
            size += 0 if known else entry[5]
            if size > HELD_BYTES:
                yield entry_batch(done, DEALT)
                done, size = [], 0
    yield entry_batch([*done, *chain.values()], DEALT)


def directory_of(buckets: Iterable[int]) -> np.ndarray:
    """The bucket of each beginning of a key, all of the length of the longest in use.

    A bucket's number is a 1 followed by the bits with which all its keys begin. A beginning that
    has no bucket yet gets one of its own.
    """
    numbers = np.array(sorted(buckets) or [2, 3])
    depth = int(numbers.max()).bit_length() - 1
    directory = np.arange(1 << depth) + (1 << depth)
    for number in numbers.tolist():
        span = depth - number.bit_length() + 1
        directory[(number << span) - (1 << depth) : ((number + 1) << span) - (1 << depth)] = number
    return directory


def with_room(directory: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The directory after splitting buckets until none has more than `capacity`.

    sizes has the bytes of the keys with each beginning, of at least the directory's length. A
    bucket isn't split beyond these.
    """
    while True:
        depth, finest = len(directory).bit_length() - 1, len(sizes).bit_length() - 1
        numbers, bucket = np.unique(directory, return_inverse=True)
        depths = np.array([n.bit_length() - 1 for n in numbers.tolist()])
        over = (np.bincount(bucket, sizes.reshape(len(directory), -1).sum(axis=1)) > capacity) & (depths < finest)
        if not over.any():
            return directory
        if (depths[over] == depth).any():
            directory = np.repeat(directory, 2)
            continue
        next_bit = np.arange(len(directory)) >> (depth - depths[bucket] - 1) & 1
        directory = np.where(over[bucket], directory * 2 + next_bit, directory)


class TextIndex:
    """An extendible-hash index of different texts in a folder of a store."""

    def __init__(self, store: Store, name: str, capacity: int = BUCKET_BYTES, bits: int = 64):
        """`bits` of a text's hash make its key."""
        self.table = PartedTable(store, name)
        self.capacity = capacity
        self.bits = bits

    def entries(self, columns: str = ENTRY, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(T.StructType.fromDDL(columns), buckets)

    def _directory(self, sizes: DataFrame, old: np.ndarray) -> np.ndarray:
        """The directory with room for texts of the given keys and lengths."""
        total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
        finest = max(len(old).bit_length() - 1, (total // self.capacity).bit_length() + 3)
        begins = F.shiftrightunsigned("key", 64 - finest).alias("begins")
        found = sizes.groupBy(begins).agg(F.sum("n_bytes").alias("n")).toArrow()  # 16 rows for each full bucket at most
        filled = np.zeros(1 << finest)
        filled[found["begins"].to_numpy()] = found["n"].to_numpy()
        return with_room(old, filled, self.capacity)

    def add(self, documents: DataFrame, keys: DataFrame) -> None:
        """Add the texts of documents (doc_id, text), whose `keys` come from `members`."""
        old = directory_of(self.table.folders())
        new_sizes = keys.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
        directory = self._directory(new_sizes.union(self.entries("key long, n_bytes long")), old)
        depth = len(directory).bit_length() - 1
        beginnings = documents.sparkSession.createDataFrame(pa.table({"begins": np.arange(len(directory)), PART: directory}))
        begins = F.shiftrightunsigned("key", 64 - depth).alias("begins")
        touched = [r[0] for r in keys.select(begins).distinct().join(beginnings, "begins").select(PART).distinct().collect()]
        known = self.table.folders()
        before = set(np.repeat(old, len(directory) // len(old))[np.isin(directory, touched)].tolist()) & set(known)
        fresh = documents.mapInArrow(partial(distinct_texts, bits=self.bits), ENTRY)
        rows = fresh.union(self.entries(buckets=before)).withColumn("begins", begins).join(F.broadcast(beginnings), "begins").drop("begins")
        dealt = rows.repartition(PART).sortWithinPartitions(PART, "key").mapInArrow(chained, f"{ENTRY}, {PART} long")
        self.table.replace(dealt, before if known else None, dealt=True)


def exact_duplicates(documents: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Each document's group of equal texts: one row for each row of documents.

    Texts are equal if they are the same after each run of ASCII white space is replaced by one
    space; a null text is empty. Returns doc_id, keep_id (the group's smallest doc_id), group_size
    (its rows), kept (doc_id is keep_id) and text_sha256 (of the replaced text, in UTF-8).

    With an index, its earlier texts count too, and the documents are added to it. Rows that
    repeat a doc_id count each, and are kept or not together. Null ids come after all others; a
    group without any other has a null keep_id and is kept. Other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    index = index or TextIndex(Store(spark, new_folder(spark)), "texts")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keys = stored(rows.mapInArrow(partial(members, bits=index.bits), "doc_id long, key long, text_sha256 string, n_bytes long"))
    index.add(rows, keys)
    groups = index.entries("key long, text_sha256 string, keep_id long, copies long").where("copies > 1")
    found = join_groups(keys, groups, ["key", "text_sha256"], "copies")
    keep = F.when(F.col("keep_id").isNull(), F.col("doc_id")).otherwise(F.nullif("keep_id", F.lit(NO_ID)))
    size = F.coalesce("copies", F.lit(1)).alias("group_size")
    return found.select("doc_id", keep.alias("keep_id"), size, F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def repeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one to keep."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
