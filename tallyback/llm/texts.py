"""Arrow and numpy helpers for tasks that read text: slices of bounded size, words, shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece holds at most `most` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes.astype(np.int64)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words between ASCII white space (space, tab to carriage return); a null text has none.

    Returns each word's index into the distinct words, the distinct words, and the
    offsets of the rows in the first array.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    filled = pc.not_equal(flat, "")
    bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = flat.filter(filled).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return coded.indices.to_numpy().astype(np.int64), distinct, kept[bounds]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with A-Z in lower case, and the rows' offsets."""
    index, distinct, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return hashes[index], offsets


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words, in order, and the rows' offsets.

    A row with fewer words has its whole sequence as one run; a row without words has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    starts = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], counts)
    last = np.repeat(offsets[1:], counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        word = np.where(starts + k < last, padded[starts + k], np.uint64(0))
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(k + 1))
    return out, ends
