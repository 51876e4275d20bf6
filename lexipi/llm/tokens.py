"""Token ids of whole texts, with repeated words encoded once.

A byte-level tokenizer never joins white space to what stands before it, so a
text can be cut before every run of white space and the pieces encoded apart.
A tokenizer that marks word ends drops white space altogether. Each worker
remembers the ids of the pieces it has seen and looks whole blocks of texts
up at once. Pieces are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lexipi.llm.arrays import blocks, span_hashes, words

# Pieces that a worker remembers before it starts afresh, and texts looked up at once.
REMEMBERED = 2_000_000
BLOCK_BYTES = 6 << 20
_encoders: dict[str, Encoder] = {}


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder:
    """Encodes columns of texts without special tokens; strings that spell one are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._marks_ends = bool(getattr(self._model, "end_of_word_suffix", None))
        # Marks that end many words, encoded once.
        self._marks = {m: self._tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)  # -1: the text around it must be encoded as a whole
        self._ids = np.zeros(0, np.uint32)

    def _piece(self, piece: str) -> list[int] | None:
        """Ids of one piece, white space in front included; None if its neighbours matter."""
        mark = self._marks.get(piece[-1:])
        word = piece if mark is None else piece[:-1]
        plain = word[1:] if word[:1] == " " else word
        if self._marks_ends and not plain.isascii():
            # Lower case of these letters depends on their place, or is no letter.
            plain = "" if "Σ" in plain or "İ" in plain else unicodedata.normalize("NFC", plain)
        if plain.isalpha():
            # A plain word is one unit for the merge rules.
            spelled = plain.lower() if self._marks_ends else word
            if spelled.isascii():
                spelled = spelled.replace(" ", self._letters[32])
            else:
                spelled = spelled.encode().decode("latin-1").translate(self._letters)
            ids = [t.id for t in self._model.tokenize(spelled)]
            return ids if mark is None else ids + mark
        bare = piece.lstrip(" \t\n\v\f\r")
        if bare and (bare[0].isspace() or bare[-1].isspace()):
            return None
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Add pieces, given by sorted new keys and their byte ranges."""
        ids: list[int] = []
        length = np.zeros(len(keys), np.int64)
        for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
            found = self._piece(raw[a:b].decode("utf-8", "replace"))
            if found is None:
                length[i] = -1
            else:
                ids += found
                length[i] = len(found)
        begin = len(self._ids) + np.concatenate([[0], np.cumsum(np.maximum(length, 0))])[:-1]
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, begin)
        self._length = np.insert(self._length, at, length)
        self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])

    def _block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = words(data, bounds)
        start, end, first = found.start, found.end, found.first
        if self._marks_ends:
            keys = found.hash
        else:
            # Each piece starts where the one before ends; white space at a text's end is a piece too.
            stop = np.concatenate([[0], end])[first[1:]]
            tail = np.flatnonzero(np.where(first[1:] > first[:-1], stop, bounds[:-1]) < bounds[1:])
            end = np.insert(end, first[1:][tail], bounds[1:][tail])
            extra = np.zeros(len(bounds), np.int64)
            extra[tail + 1] = 1
            first = first + np.cumsum(extra)
            start = np.concatenate([[0], end])[:-1]
            begins = first[:-1][first[1:] > first[:-1]]
            start[begins] = bounds[:-1][first[1:] > first[:-1]]
            keys = span_hashes(data, start, end)
        distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self._keys)] = self._keys[at[at < len(self._keys)]] != distinct[at < len(self._keys)]
        if new.any():
            if len(self._keys) + new.sum() > REMEMBERED:
                self._forget()
                new[:] = True
            self._learn(distinct[new], data.tobytes(), start[where[new]], end[where[new]])
            at = np.searchsorted(self._keys, distinct)
        length = self._length[at][back]
        whole = np.unique(np.searchsorted(first, np.flatnonzero(length < 0), side="right") - 1)
        length = np.maximum(length, 0)
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self._ids[np.repeat(self._start[at][back] - ends[:-1], length) + np.arange(ends[-1])]
        ends = ends[first]
        if len(whole):
            parts = np.split(ids, ends[1:-1])
            for i in whole.tolist():
                text = data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")
                parts[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, ends

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block of texts: the index of its first, all ids, and each text's bounds in them."""
        for first, data, bounds in blocks(texts, BLOCK_BYTES):
            yield first, *self._block(data, bounds)


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
