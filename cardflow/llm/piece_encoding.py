"""Encoding and decoding with merge-type SentencePiece vocabularies.

An encoding by merges is the only sequence of pieces in which every two
neighbours are compatible: merging their joined text again gives the same two
pieces.  So a text is encoded from left to right by the longest piece that an
Aho-Corasick automaton found at each place.  If that piece does not go with its
neighbour, the next shorter one is tried; where none is left, the place is
marked as failed and the search goes back by one piece.  Pairs once checked are
remembered, so merging is rare.

No piece holds a space behind another character, so the units between such
places are independent and each distinct unit is encoded once per worker.

Vocabularies must be of the merge type with an identity normalizer, a dummy
prefix and byte fallback, as Llama-style models have.  A null text counts as
empty; its encoding is the end id alone.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_UNITS = 1_000_000
REMEMBERED_PAIRS = 400_000
TEXTS_AT_ONCE = 100


class PieceEncoder:
    """Encodes and decodes texts by the pieces and scores of a serialized model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self.end_id = vocabulary.eos_id()
        special = {i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        self.byte_of = {i: int(self.pieces[i][3:5], 16) for i in range(size) if vocabulary.is_byte(i)}
        self.byte_id = {b: i for i, b in self.byte_of.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special and i not in self.byte_of}
        self.score = {p: vocabulary.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary has pieces that reach across spaces")
        self.length = [*map(len, self.pieces), 1]  # the last, at -1, is that of a character without a piece
        self.shorter = [-1] * size
        self.automaton = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.shorter[i] = next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), -1)
            self.automaton.add_word(p, i)
        self.automaton.make_automaton()
        # Units also end before a line feed or a mark behind a letter, where no piece reaches across.
        joins = re.compile(r"[^\W\d_][.,;:!?]|\n")
        if any(joins.search(p) for p in self.ids):
            self.unit = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self.unit = re.compile(rf"{SPACE}*[^\W\d_]+(?=[.,;:!?])|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.text_of = [p.replace(SPACE, " ") for p in self.pieces]
        self.part_of_character = np.zeros(size, dtype=bool)
        for i in special:
            self.text_of[i] = ""
        for i, b in self.byte_of.items():
            self.text_of[i] = chr(b)
            self.part_of_character[i] = b >= 128
        self.checked: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}  # the end id closes each text
        self.starts, self.flat = array("q", [0, 1]), array("i", [self.end_id])

    def merge(self, text: str) -> list[str]:
        """Join the best-scored pair of neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """True if merging keeps two neighbours apart; a left one of -1 is none."""
        pair = [self.pieces[i] for i in (left, right) if i >= 0]
        return self.merge("".join(pair)) == pair

    def encode_unit(self, unit: str) -> list[int]:
        """The ids of a text in which merges may reach from end to end."""
        n, length, shorter, checked = len(unit), self.length, self.shorter, self.checked
        longest = [-1] * (n + 1)
        for end, i in self.automaton.iter(unit):
            longest[end + 1 - length[i]] = i
        out: list[int] = []  # -1 stands for a character without a piece
        failed, at, piece, before = 0, 0, longest[0], -1
        while at < n:
            while piece >= 0:
                end = at + length[piece]
                if not failed >> end & 1:
                    pair = before << 20 | piece
                    fits = checked.get(pair)
                    if fits is None:
                        fits = checked[pair] = self._compatible(before, piece)
                    if fits:
                        break
                piece = shorter[piece]
            else:
                if longest[at] >= 0:  # every piece here fails: go back to the one before
                    failed |= 1 << at
                    piece = out.pop()
                    at -= length[piece]
                    before = out[-1] if out else -1
                    continue
                end = at + 1
            out.append(piece)
            at, before, piece = end, piece, longest[end]
        if -1 not in out:
            return out
        ids, at = [], 0
        for piece in out:
            ids += [piece] if piece >= 0 else [self.byte_id[b] for b in unit[at].encode("utf-8", "replace")]
            at += length[piece]
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of all texts, each closed by the end id.

        A few texts at a time keep the working arrays within the processor's cache.
        """
        parts = [self._encode_some(texts[k : k + TEXTS_AT_ONCE]) for k in range(0, len(texts), TEXTS_AT_ONCE)]
        sizes, ids = ([p[i] for p in parts] or [np.empty(0, dtype=np.int32)] for i in (0, 1))
        return np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32), np.concatenate(ids)

    def _encode_some(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED_UNITS:
            self._forget()
        if len(self.checked) > REMEMBERED_PAIRS:
            self.checked.clear()
        known, order, ends = self.known, [], []
        for text in texts:
            if text:
                units = self.unit.findall(SPACE + text.replace(" ", SPACE))
                places = list(map(known.get, units))
                if None in places:
                    places = [self._place(u) if k is None else k for u, k in zip(units, places, strict=True)]
                order += places
            order.append(0)
            ends.append(len(order))
        starts, flat = np.frombuffer(self.starts, dtype=np.int64), np.frombuffer(self.flat, dtype=np.int32)
        units = np.array(order, dtype=np.int64)
        sizes = starts[units + 1] - starts[units]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(upto[np.array([0, *ends])]), flat[np.arange(upto[-1]) + np.repeat(starts[units] - upto[:-1], sizes)]

    def _place(self, unit: str) -> int:
        place = self.known.get(unit)
        if place is None:
            self.known[unit] = place = len(self.starts) - 1
            self.flat.extend(self.encode_unit(unit))
            self.starts.append(len(self.flat))
        return place

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become U+FFFD."""
        if not len(ids):
            return ""
        if not self.part_of_character[ids].any():
            text = "".join(map(self.text_of.__getitem__, ids.tolist()))
        else:
            parts, held = [], bytearray()
            for i in ids.tolist():
                if i in self.byte_of:
                    held.append(self.byte_of[i])
                    continue
                if held:
                    parts.append(held.decode("utf-8", "replace"))
                    held.clear()
                parts.append(self.text_of[i])
            text = "".join([*parts, held.decode("utf-8", "replace")])
        return text[1:] if self.pieces[ids[0]].startswith(SPACE) else text


@lru_cache(2)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model)


class PieceCodec:
    """Column functions for one model file.

    The driver reads the file, under a megabyte, and Spark broadcasts it, so
    executors need no copy of their own.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as f:
            model = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            offsets, ids = _encoder(model.value).encode(texts.to_pylist())
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

        @F.arrow_udf("string")
        def decode(sequences: pa.Array) -> pa.Array:
            encoder = _encoder(model.value)
            ids, ends = sequences.flatten().to_numpy(), np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
            return pa.array([encoder.decode(s) for s in np.split(ids, ends[:-1])], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Ids of each whole text with an end id."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of each sequence of ids."""
        return self._decode(ids)
