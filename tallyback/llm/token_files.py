"""Token ids of a corpus in compact binary blocks, numbered by frequency.

The most frequent token gets number 0, so most numbers fit one byte. A block holds whole
documents in ascending doc_id order. Its `data` has each number's one to four low bytes,
and its `control` has two bits for each number that say how many, four numbers to a byte;
a reader finds every length with one table lookup for each control byte. Blocks are rows of
a Parquet table, which Spark writes atomically to any file system, and so is the table of
ids by frequency rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.encoding import word_encoder
from tallyback.llm.texts import slices
from tallyback.sources.store import new_folder, stored

END_ID = 1
BLOCK_TOKENS = 1 << 20
#: Bytes of text encoded at once. A task takes some thirty times as much memory.
SLICE = 2 << 20
#: Lengths in bytes of the four numbers that a control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
CODED = "doc_id long, ids binary, crc long"
BLOCKS = "shard int, block int, start long, doc_ids array<long>, n_tokens array<long>, control binary, data binary"
DIGEST = "doc_id long, start long, n_tokens long, ids_crc32 long, shard int, block int"


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = sum((numbers >= 1 << 8 * k).astype(np.uint8) for k in (1, 2, 3))
    four = np.zeros(-len(numbers) % 4 + len(numbers), np.uint8)
    four[: len(numbers)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    octets = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), octets[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first `count` numbers of a block."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    octets = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    starts = np.cumsum(lengths) - lengths
    numbers = octets[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        numbers[more] |= octets[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def encode(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    for piece in slices(batches, "text", SLICE):
        ids, ends = encoder.encode(piece["text"])
        rows = [np.append(ids[a:b], end_id).astype("<u4") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        crcs = [zlib.crc32(r) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], pa.array([r.astype(encoder.ids.dtype).tobytes() for r in rows], pa.binary()), pa.array(crcs, pa.int64())],
            ["doc_id", "ids", "crc"],
        )


def count_ids(batches: Iterable[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    """Occurrences of each id in a task's rows."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch["ids"]:
            found = np.bincount(np.frombuffer(row.as_buffer(), dtype), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])


def to_blocks(batches: Iterable[pa.RecordBatch], dtype: str, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of a task's rows, numbered in order."""
    shard, block, start = TaskContext.get().partitionId(), 0, 0
    doc_ids, parts, size = [], [], 0

    def full() -> pa.RecordBatch:
        control, data = pack(ranks[np.concatenate(parts)])
        row = {"shard": shard, "block": block, "start": start, "doc_ids": doc_ids, "n_tokens": [len(p) for p in parts], "control": control, "data": data}
        schema = pa.schema(
            [
                ("shard", pa.int32()),
                ("block", pa.int32()),
                ("start", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())),
                ("control", pa.binary()),
                ("data", pa.binary()),
            ]
        )
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
            doc_ids.append(doc_id)
            parts.append(np.frombuffer(ids.as_buffer(), dtype))
            size += len(parts[-1])
            if size >= BLOCK_TOKENS:
                yield full()
                doc_ids, parts, block, start, size = [], [], block + 1, start + size, 0
    if parts:
        yield full()


def digest(batches: Iterable[pa.RecordBatch], ids: np.ndarray, before: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """doc_id, start, n_tokens and checksum of each document in the blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(lengths)
            coded = ids[unpack(row["control"], row["data"], int(ends[-1]))]
            starts = ends - lengths
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"] + before[row["shard"]]),
                    pa.array(lengths),
                    pa.array([zlib.crc32(coded[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    pa.array(np.full(len(ends), row["shard"], np.int32)),
                    pa.array(np.full(len(ends), row["block"], np.int32)),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32", "shard", "block"],
            )


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus: the folder's tables `blocks` and `ids` (token id by frequency rank)."""

    spark: SparkSession
    folder: str

    def ids(self) -> np.ndarray:
        """Token ids, the most frequent first; as many as the vocabulary has at most."""
        rows = self.spark.read.parquet(f"{self.folder}/ids").collect()
        out = np.zeros(len(rows), "<u4")
        for r in rows:
            out[r["rank"]] = r["id"]
        return out

    def documents(self) -> DataFrame:
        """Each document's place, length and checksum, decoded from the blocks."""
        blocks = self.spark.read.schema(BLOCKS).parquet(f"{self.folder}/blocks")
        tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
        sizes = sorted(blocks.groupBy("shard").agg(F.sum(tokens).alias("n")).collect())  # one row for each file
        before = dict(zip([r["shard"] for r in sizes], np.cumsum([0] + [r["n"] for r in sizes]).tolist(), strict=False))
        return blocks.mapInArrow(partial(digest, ids=self.ids(), before=before), DIGEST)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> TokenFiles:
    """Encode every document's whole text, append end_id, and write the blocks to `folder`.

    A null or empty text is the end id alone. A null doc_id comes first. Rows that share a
    doc_id all stay, ordered by the checksum of their ids. An empty table gives no block.
    Columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    dtype = word_encoder(tokenizer).ids.dtype.str
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    coded = stored(rows.mapInArrow(partial(encode, tokenizer=tokenizer, end_id=end_id), CODED))
    counts = coded.select("ids").mapInArrow(partial(count_ids, dtype=dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [r["id"] for r in sorted(counts.collect(), key=lambda r: (-r["n"], r["id"]))]  # at most the vocabulary
    spark.createDataFrame([(k, i) for k, i in enumerate(ranked)], "rank int, id long").coalesce(1).write.parquet(f"{folder}/ids")
    ranks = np.zeros(max(ranked, default=0) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    ordered = coded.repartitionByRange("doc_id", "crc").sortWithinPartitions("doc_id", "crc")
    ordered.mapInArrow(partial(to_blocks, dtype=dtype, ranks=ranks), BLOCKS).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    return TokenFiles(spark, folder)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written files, with their number and checksum."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_token_files(documents, tokenizer, new_folder(spark)).documents()
