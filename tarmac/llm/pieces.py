"""Encoding and decoding as the sentencepiece library does with a BPE model.

The library merges the characters of a text step by step, best pair first. The same result can
be had without the steps: it is the only way to cut the text into pieces in which every two
neighbours are what merging their joint text gives. So pieces are laid from left to right,
the longest first, which an Aho-Corasick automaton finds for all places in one pass. Where the
next piece does not suit the one before, a shorter one is tried, and if none suits, the piece
before is taken back and its place marked in a field of flags as failed. Each place fails once
at most, so a text takes time in proportion to its length, whatever it looks like. Whether two
pieces suit is found by merging their text, and remembered.

Texts are cut into words before that: before a space that follows another character, and
wherever two characters stand side by side in no piece, since no piece reaches over these
places. Each worker remembers the ids of recent words and parts of words.

Token ids travel as binary columns of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), four bytes a token.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tarmac.llm.columns import let_workers_import

SPACE = "▁"
#: Entries that a worker remembers in each of its two tables, at most; one takes about 200 bytes.
REMEMBERED = 120_000

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


@dataclass(frozen=True)
class PieceModel:
    """What encoding and decoding need to know of a model file."""

    #: Text, score and id of the pieces that merging can give.
    pieces: dict[str, tuple[float, int]]
    #: Ids of the 256 pieces that stand for single bytes.
    bytes: tuple[int, ...]
    begin: int
    end: int
    #: What every other id decodes to: nothing for begin and end, a fixed text for unknown.
    others: dict[int, str]
    size: int


def read_model(path: str) -> PieceModel:
    """Read a model file of the sentencepiece library.

    It must be a BPE model with pieces for single bytes, which takes texts as they are but for
    a space before the first character. Others raise ValueError.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    normal, trained = model.normalizer_spec, model.trainer_spec
    pieces, byte_ids, others = {}, {}, {}
    for i, piece in enumerate(model.pieces):
        if piece.type == kinds.NORMAL:
            pieces[piece.piece] = (piece.score, i)
        elif piece.type == kinds.BYTE:
            byte_ids[int(piece.piece[1:-1], 16)] = i
        elif piece.type in (kinds.CONTROL, kinds.UNKNOWN):
            others[i] = trained.unk_surface if piece.type == kinds.UNKNOWN else ""
        else:
            raise ValueError(f"piece {piece.piece!r} is of a kind that is not supported")
    plain = normal.add_dummy_prefix and normal.escape_whitespaces and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
    if trained.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or len(byte_ids) != 256 or not plain or trained.treat_whitespace_as_suffix:
        raise ValueError("not a BPE model with byte pieces and unchanged texts")
    named = {piece.piece: i for i, piece in enumerate(model.pieces)}
    ends = named[trained.bos_piece], named[trained.eos_piece]
    return PieceModel(pieces, tuple(byte_ids[b] for b in range(256)), *ends, others, len(model.pieces))


class Encoder:
    """Encodes texts in one process."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.find = ahocorasick.Automaton()
        # A character that occurs in pieces but is none itself still takes part in merging.
        self.ids = {char: self._bytes(char) for piece in model.pieces for char in piece}
        self.ids |= {piece: struct.pack("<I", i) for piece, (_, i) in model.pieces.items()}
        for piece in self.ids:
            self.find.add_word(piece, (len(piece) - 1, piece))
        self.find.make_automaton()
        self.pairs = {pair for piece in model.pieces for pair in zip(piece, piece[1:])}
        alone = re.escape("".join({*map(chr, range(32))} - {char for piece in model.pieces for char in piece}))
        spaced = any(a != SPACE and b == SPACE for a, b in self.pairs)
        self.cut = re.compile(f"[^{alone}]+|[{alone}]+" if spaced else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+")
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.suits: dict[tuple[str, str], bool] = {}

    def _bytes(self, text: str) -> bytes:
        return struct.pack(f"<{len(text.encode())}I", *[self.model.bytes[b] for b in text.encode()])

    def _merged(self, text: str) -> list[str]:
        """Merge a short text's characters: best score first, leftmost among equals."""
        parts, pieces = list(text), self.model.pieces
        while True:
            scores = [(pieces[a + b][0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
            if not scores:
                return parts
            i = -max(scores)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _suits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or begin a text if that is empty."""
        if len(self.suits) >= 2 * REMEMBERED:
            self.suits.clear()
        suits = self.suits[before, piece] = self._merged(before + piece) == [p for p in (before, piece) if p]
        return suits

    def _pieces(self, text: str, longest: list[str]) -> list[str]:
        """The pieces of a text in which every character occurs in some piece."""
        suits, shorter = self.suits.get, self.shorter
        n, at, before, piece = len(text), 0, "", longest[0]
        found, failed = [], bytearray(n + 1)
        while at < n:
            while piece:
                end = at + len(piece)
                if not failed[end]:
                    fits = suits((before, piece))
                    if fits or fits is None and self._suits(before, piece):
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at, before = end, piece
                piece = longest[at] if at < n else ""
            else:
                failed[at] = 1
                at -= len(before)
                piece = shorter[found.pop()]
                before = found[-1] if found else ""
        return found

    def _part(self, text: str) -> bytes:
        longest = [""] * len(text)
        for end, (before, piece) in self.find.iter(text):
            longest[end - before] = piece  # of pieces from one place, the longest ends last
        ids, packed, start = self.ids, [], 0
        while start < len(text):
            end = longest.index("", start) if "" in longest[start:] else len(text)
            if end > start:
                packed += [ids[piece] for piece in self._pieces(text[start:end], longest[start:end])]
            if end < len(text):
                packed.append(self._bytes(text[end]))
            start = end + 1
        return b"".join(packed)

    def _remembered(self, part: str, find: Callable[[str], bytes]) -> bytes:
        """Packed ids of a part that is not among the latest: from the older ones, or else found."""
        ids = self.older.get(part) or find(part)
        if len(part) < 40:
            if len(self.known) >= REMEMBERED:
                self.older = dict(self.known)
                self.known.clear()
            self.known[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Packed ids of a word, which is cut between characters that no piece has side by side."""
        pairs, known = self.pairs, self.known
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in pairs]
        if not cuts:
            return self._part(word)
        parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        return b"".join([known.get(part) or self._remembered(part, self._part) for part in parts])

    def encode(self, text: str | None) -> bytes:
        """Packed token ids of ``text`` between those for begin and end."""
        packed, known = [struct.pack("<I", self.model.begin)], self.known
        for part in self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            packed.append(known.get(part) or self._remembered(part, self._word))
        packed.append(struct.pack("<I", self.model.end))
        return b"".join(packed)


class Decoder:
    """Turns packed token ids into texts."""

    def __init__(self, model: PieceModel):
        self.texts = [b""] * model.size
        for piece, (_, i) in model.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for i, text in model.others.items():
            self.texts[i] = text.encode()
        for b, i in enumerate(model.bytes):
            self.texts[i] = bytes([b])
        self.silent = {i for i, text in model.others.items() if not text}
        self.spaced = {i for piece, (_, i) in model.pieces.items() if piece.startswith(SPACE)}

    def decode(self, packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        first = next((k for k, i in enumerate(ids) if self.texts[i]), None)
        parts = [self.texts[i] for i in ids]
        if first is not None and ids[first] in self.spaced:
            parts[first] = parts[first][1:]  # the space that encoding put before the text
        # Bytes that are no UTF-8 are replaced one by one, and those on both sides of another piece
        # never join. Most pieces are whole characters, which keep them apart anyway.
        cuts = [k for k, i in enumerate(ids) if i in self.silent and 0 < k < len(ids) - 1]
        stretches = zip([0, *cuts], [*cuts, len(ids)])
        return "".join([b"".join(parts[a:b]).decode("utf-8", "each_byte") for a, b in stretches])


def encode(spark: SparkSession, text: Column, model: PieceModel) -> Column:
    """Binary column with the token ids of ``text``, with those for begin and end.

    A missing or empty text has these two only. The names of special tokens are ordinary text.
    The model's pieces travel with the function; their number does not depend on the corpus.
    """
    let_workers_import(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("binary")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield texts.map(encoder.encode)

    return token_ids(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """String column with the text that packed token ids stand for; missing ids give ''."""
    let_workers_import(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(shared.value)
        for packed in batches:
            yield packed.map(decoder.decode)

    return texts(F.coalesce(ids, F.lit(b"")))


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
