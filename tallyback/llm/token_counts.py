"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one would give other tokens than the whole document has, because a
token can reach across a boundary. Here the whole text is encoded once, and each token goes
to the section that holds most of its characters, or to the earlier one if two hold as many.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyback.llm.texts import slices

#: Unicode's white space.
SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the text after it. No token reaches from one piece into the next.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+$")
PIECES_KEPT = 500_000
COUNTS = "doc_id long, section int, start long, end long, n_tokens long, crossing long"


class SpanEncoder:
    """Character spans of a byte-level tokenizer's tokens, remembered by piece."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, int] = {}
        self.ends, self.spans = np.zeros(1, np.int64), np.zeros((0, 2), np.int64)

    def learn(self, pieces: set[str]) -> None:
        """Add the pieces' spans, within the piece; start afresh once there are too many."""
        if len(self.known) > PIECES_KEPT:
            self.known, self.ends, self.spans = {}, np.zeros(1, np.int64), np.zeros((0, 2), np.int64)
        new = [p for p in pieces if p not in self.known]
        spans = [e.offsets for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(s) for s in spans], dtype=np.int64)])
        self.spans = np.concatenate([self.spans, np.array([x for s in spans for x in s], np.int64).reshape(-1, 2)])

    def encode(self, pieces: list[str]) -> np.ndarray:
        """Spans of all tokens of a text that is cut into pieces, (tokens, 2)."""
        place = np.array([self.known[p] for p in pieces], np.int64)
        lengths = np.array([len(p) for p in pieces], np.int64)
        counts = self.ends[place + 1] - self.ends[place]
        first = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.ends[place] - first, counts)
        return self.spans[at] + np.repeat(np.cumsum(lengths) - lengths, counts)[:, None]


@functools.cache
def span_encoder(path: str) -> SpanEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return SpanEncoder(path)


def line_starts(text: str) -> np.ndarray:
    """Where the lines of a text begin; a line break belongs to the line that it ends."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(points == 10) + 1
    return np.concatenate([[0], starts[starts < len(points)]])


def allotted(spans: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens given to each section, and how many of them also reach into another one."""
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.maximum(np.searchsorted(starts, spans[:, 1] - 1, side="right") - 1, first)
    owner = first.copy()
    for k in np.flatnonzero(last > first):
        edges = np.clip(np.append(starts[first[k] : last[k] + 1], starts[last[k] + 1] if last[k] + 1 < len(starts) else length), *spans[k])
        owner[k] = first[k] + int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[last > first], minlength=len(starts))


def count_sections(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = span_encoder(tokenizer)
    for piece in slices(batches, "text"):
        texts = [t or "" for t in piece["text"].to_numpy(zero_copy_only=False)]
        parts = [PIECE.findall(t) for t in texts]
        encoder.learn({p for part in parts for p in part})
        rows: list[list[np.ndarray]] = [[], [], [], [], [], []]
        for k, (text, part) in enumerate(zip(texts, parts, strict=True)):
            starts = line_starts(text)
            counts, crossing = allotted(encoder.encode(part), starts, len(text))
            sections = np.arange(len(starts))
            found = (np.full_like(sections, k), sections, starts, np.append(starts[1:], len(text)), counts, crossing)
            for column, values in zip(rows, found, strict=True):
                column.append(values)
        row, section, *rest = (np.concatenate(c) for c in rows)
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"].take(pa.array(row)), pa.array(section.astype(np.int32)), *(pa.array(c.astype(np.int64)) for c in rest)],
            ["doc_id", "section", "start", "end", "n_tokens", "crossing"],
        )


def section_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every line of every document.

    Returns doc_id, section (from 0), start and end (in characters), n_tokens, and crossing (those of
    them that reach into another line). A document's counts add up to its own tokens. A
    null or empty text has one section without tokens. Repeated documents each have their
    rows, and a null doc_id stays null. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(count_sections, tokenizer=tokenizer), COUNTS)


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return section_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
