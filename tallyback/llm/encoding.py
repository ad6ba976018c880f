"""Encoding many texts with a byte-pair tokenizer by encoding each distinct piece once.

Such a tokenizer first cuts a text where white space or a run of punctuation begins, and no
token reaches across a cut. A text's ids are therefore those of its pieces in order. Pieces
repeat, so a worker keeps the ids of those that it meets most often.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyback.llm.texts import split_words

#: Beyond this number, a worker forgets the pieces that it meets least often. Most come once or twice.
PIECES_KEPT = 300_000
#: A character that is one token and hardly ever comes in texts. It parts the pieces that are encoded together.
MARK = "\x01"
#: A letter or digit and the run of other characters after it: whole after one of the given letters, else apart.
PUNCTUATION = r"([{}][^\s\pL\pN]+)|([\pL\pN])([.,!?;:$#*%&|][^\s\pL\pN]*)"


def ends_in_mark(tokenizer: Tokenizer) -> list[str]:
    """Letters that the tokenizer writes as a letter and a mark, which it then joins to punctuation."""
    letters = (chr(k) for k in range(128, sys.maxunicode + 1) if chr(k).isalnum())
    written = {c: tokenizer.normalizer.normalize_str(c) for c in letters} if tokenizer.normalizer else {}
    return [c for c, text in written.items() if text and not text[-1].isalnum()]


class WordEncoder:
    """Token ids of whole texts, for a tokenizer that lower-cases and drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.punctuation = PUNCTUATION.format("".join(ends_in_mark(self.tokenizer)) or r"\x00")
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.uses = np.zeros(1 << 16, np.int32)

    def _ids_at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at some places one after the other, and the pieces' offsets."""
        starts, lengths = self.ends[place], self.ends[place + 1] - self.ends[place]
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends

    def _forget(self) -> None:
        """Keep the pieces that came in most calls, half of PIECES_KEPT; older calls count less."""
        kept = np.sort(np.argsort(-self.uses[: len(self.places)], kind="stable")[: PIECES_KEPT // 2])
        names, uses = list(self.places), self.uses[kept] // 2
        ids, ends = self._ids_at(kept)
        self.places = {names[k]: place for place, k in enumerate(kept.tolist())}
        self.ids[: len(ids)], self.ends[: len(ends)] = ids, ends
        self.uses[:] = 0
        self.uses[: len(uses)] = uses

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 10_000):
            part = pieces[at : at + 10_000]
            ids, ends = self._each(part)
            first = len(self.places)
            if first + len(part) + 1 > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
                self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
            self.places.update(zip(part, range(first, first + len(part)), strict=True))
            ends = self.ends[first] + ends[1:]
            self.ends[first + 1 : first + 1 + len(part)] = ends
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.ends[first] : ends[-1]] = ids

    def _each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and their offsets, from one text with a mark after each piece."""
        text = "".join(f"{p} {MARK} " for p in pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(pieces):  # a piece holds the mark itself
            return self._whole(pieces)
        return np.delete(ids, marks), np.concatenate([[0], marks - np.arange(len(marks))])

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.array([i for x in coded for i in x], self.ids.dtype)
        return flat, np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the texts' offsets; a null is empty."""
        texts = pc.fill_null(texts, "")
        if any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.special):
            return self._whole(texts.to_pylist())
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), self.punctuation, r"\1\2 \3 ")
        index, distinct, offsets = split_words(spaced)
        if len(self.places) > PIECES_KEPT:
            self._forget()
        known = self.places
        self._learn([w for w in distinct if w not in known])
        places = np.array([known[w] for w in distinct], np.int64)
        self.uses[places] += 1
        ids, ends = self._ids_at(places[index])
        return ids, ends[offsets]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
