"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

A text is cut into pieces by a split pattern and each piece is merged on its own. Merging
keeps a segment tree over the piece's byte positions. A leaf holds the rank of the pair that
starts there, and the root therefore names the lowest rank and, among equals, the leftmost
position. One merge changes at most three leaves, so a piece of n bytes takes O(n log n)
whatever it looks like; a run of a million equal characters is no special case.

Token ids travel as binary columns of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), four bytes a token.
"""

from __future__ import annotations

import base64
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.columns import kept_by_worker, let_workers_import

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces, and words, that a Python worker remembers with their ids.
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank is merged first, leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    mask = leaves - 1
    bits = leaves.bit_length()
    no_pair = 1 << 62
    tree = [no_pair] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << bits | i
    for i in range(leaves - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after = list(range(1, n + 2))
    before = list(range(-1, n))

    get = ranks.get
    while (root := tree[1]) != no_pair:
        i = root & mask
        gone = after[i]
        end = after[gone]
        after[i] = end
        before[end] = i
        tree[leaves + gone] = no_pair
        rank = get(piece[i : after[end]]) if end < n else None
        tree[leaves + i] = no_pair if rank is None else rank << bits | i
        first = i
        if i:
            first = before[i]
            rank = get(piece[first:end])
            tree[leaves + first] = no_pair if rank is None else rank << bits | first
        # The three leaves' ancestors, level by level; they soon are one node.
        low, mid, high = leaves + first >> 1, leaves + i >> 1, leaves + gone >> 1
        while high:
            left, right = tree[2 * high], tree[2 * high + 1]
            tree[high] = left if left < right else right
            if low != high:
                if mid != high:
                    left, right = tree[2 * mid], tree[2 * mid + 1]
                    tree[mid] = left if left < right else right
                if low != mid:
                    left, right = tree[2 * low], tree[2 * low + 1]
                    tree[low] = left if left < right else right
            low, mid, high = low >> 1, mid >> 1, high >> 1

    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class _Unsplit(Exception):
    """A space here does not begin a piece."""


class _Pieces(dict):
    """Packed ids by piece."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode("utf-8"), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = packed
        return packed


class _Words(dict):
    """Packed ids of a space and the characters up to the next space, by those characters.

    A piece holds white space only at its start, so a space after any other character
    begins a new piece and what lies between two such spaces can be looked up as a whole.
    """

    def __init__(self, pieces: _Pieces, split: regex.Pattern):
        super().__init__()
        self.pieces, self.split = pieces, split

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _Unsplit
        packed = self.of(" " + word)
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        return b"".join([self.pieces[m.group()] for m in self.split.finditer(text)])


class Encoder:
    """Encodes texts in one process and remembers what it has merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.words = _Words(_Pieces(ranks), regex.compile(pattern))

    def encode(self, text: str | None) -> bytes:
        """Packed token ids of ``text``; none for a missing or empty text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.words.of(text)
        try:
            return self.words.of(first) + b"".join(map(self.words.__getitem__, rest))
        except _Unsplit:
            return self.words.of(text)


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Binary column with the token ids of ``text``; a missing or empty text has none.

    No special tokens: their strings are ordinary text. The rank table is broadcast; its
    size is that of the vocabulary and does not depend on the corpus.
    """
    let_workers_import(spark)
    table, key = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    @F.pandas_udf("binary")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept_by_worker(key, lambda: Encoder(table.value, pattern))
        for texts in batches:
            yield texts.map(encoder.encode)

    return token_ids(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """Binary column with the UTF-8 bytes that packed token ids stand for."""
    let_workers_import(spark)
    table, key = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()}), uuid.uuid4().hex

    @F.pandas_udf("binary")
    def text_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = kept_by_worker(key, lambda: table.value).__getitem__
        for packed in batches:
            yield packed.map(lambda x: b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())))

    return text_bytes(ids)


def ranks_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
