"""Groups of near-identical documents: an exact Jaccard join on word shingles.

Two documents are linked when the sets of their n-word shingles overlap by ``percent`` of
their union or more. No such pair is missed, and a pair is compared once:

1. Every document is reduced to its set. Equal sets form a class, and one member stands for it.
2. Sets are put in one global order, rare shingles first. Linked sets must share a shingle
   among the first tenth or so of each (the prefix), so only prefixes are joined.
3. A pair that meets in a prefix must also pass a bound on the two lengths and one on what
   can still follow the shared position. A suffix filter then compares how many shingles each
   set has in every part of the hash range, which takes 128 bytes a set and drops nearly all
   pairs that would fail. The survivors fetch their texts and are compared whole.

Large groups of near copies would still meet in quadratically many pairs. Therefore each
prefix shingle first offers its documents to one of them, and only documents which that
leaves in different groups are joined with each other. The groups are the same as with all
pairs, since a further link inside a group changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tarmac.llm.columns import let_workers_import, scratch_tables, text_batches
from tarmac.llm.components import connected_components
from tarmac.session import new_work_dir

#: Shingles whose frequency is known when sets are ordered. The order decides only how many
#: candidates there are, never the result.
KNOWN_SHINGLES = 200_000
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
#: Bytes of text that are hashed at once.
_BLOCK = 1 << 16
# White space becomes 0, and 0 what no UTF-8 text holds.
_CODES = bytes(0 if bytes([i]).isspace() else i or 255 for i in bytes(range(256)).lower())
_POWERS, _INVERSE_POWERS = (
    np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, x, np.uint64)), dtype=np.uint64)
    for x in (int(_MULTIPLIER), pow(int(_MULTIPLIER), -1, 1 << 64))
)
#: Parts of the hash range in which the shingles of each set are counted.
_PARTS = 128


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text``: what lies between ASCII white space, with A-Z in lower case.

    A word's hash is a polynomial of its bytes. One running sum gives those of a whole block of text, so no
    table of words is kept. The few words over 64 bytes are hashed one by one.
    """
    data = text.encode("utf-8").translate(_CODES)
    blocks, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        end = len(data) if len(data) - start <= _BLOCK else data.rfind(b"\0", start + 1, start + _BLOCK)
        if end < 0:  # one word fills more than a block
            end = data.find(b"\0", start + _BLOCK)
            end = len(data) if end < 0 else end
            blocks.append(np.array([xxhash.xxh3_64_intdigest(data[start:end].strip(b"\0"))], np.uint64))
        else:
            codes = np.frombuffer(data, np.uint8, end - start, start)
            white = np.ones(len(codes) + 2, bool)
            np.equal(codes, 0, out=white[1:-1])
            edges = np.flatnonzero(white[1:] != white[:-1])
            starts, ends = edges[::2], edges[1::2]
            sums = np.cumsum(codes * _POWERS[: len(codes)])[ends - 1]
            sums[1:] -= sums[:-1].copy()
            hashes = sums * _INVERSE_POWERS[starts]
            for i in np.flatnonzero(ends - starts > 64).tolist():
                hashes[i] = xxhash.xxh3_64_intdigest(data[start + starts[i] : start + ends[i]])
            blocks.append(hashes)
        start = end
    return np.concatenate(blocks)


class Shingler:
    """Sorted distinct 64-bit hashes of a text's n-word shingles.

    Words are what lies between ASCII white space, with A-Z in lower case. A text of fewer
    words than ``width`` has one shingle, the whole of it; one without words has none.
    """

    def __init__(self, width: int):
        self.width = width

    def __call__(self, text: str) -> np.ndarray:
        hashes = word_hashes(text)
        if not len(hashes):
            return np.zeros(0, np.int64)
        width = min(self.width, len(hashes))
        out = np.full(len(hashes) - width + 1, width, np.uint64)
        for k in range(width):
            out ^= hashes[k : k + len(out)]
            out *= _MULTIPLIER
            out ^= out >> _SHIFT
        out = np.sort(out.view(np.int64))
        new = np.ones(len(out), bool)
        np.not_equal(out[1:], out[:-1], out=new[1:])
        return out[new]


def _common_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how many documents have each, at least.

    Tasks count within some thousand documents at a time and report what occurs in several.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for frame in frames:
            for texts in text_batches(frame["text"], 16_000_000):
                found, times = np.unique(np.concatenate([shingles(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"shingle": found[times > 3], "n": times[times > 3]})

    top = (
        documents.select("text").mapInPandas(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(KNOWN_SHINGLES).toPandas().sort_values("shingle")
    )
    return top.shingle.to_numpy(np.int64), top.n.to_numpy(np.int64)


def spread(shingles: np.ndarray) -> bytes:
    """How many of a set's hashes lie in each part of their range, 255 at most."""
    parts = shingles.view(np.uint64) >> np.uint64(64 - _PARTS.bit_length() + 1)
    return np.minimum(np.bincount(parts.astype(np.int64), minlength=_PARTS), 255).astype(np.uint8).tobytes()


@F.pandas_udf(LongType())
def spread_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """A lower bound on how many elements are in only one of two sets, from their part counts."""
    one, other = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _PARTS).astype(np.int64) for x in (a, b))
    return pd.Series(np.abs(one - other).sum(axis=1))


def shingle_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n, signature, prefix, spread): set size, a hash of the set, its rarest shingles, its part counts."""
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(documents, width))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, (known, times) = Shingler(width), common.value

        def row(text: str) -> tuple[int, str, np.ndarray, bytes]:
            found = shingles(text)
            if not len(found):
                return 0, "", found, b""
            frequency = np.zeros(len(found), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                frequency = np.where(known[at] == found, times[at], 0)
            first = len(found) - (len(found) * percent + 99) // 100 + 1
            return len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), found[np.lexsort((found, frequency))[:first]], spread(found)

        for frame in frames:
            at = 0
            for texts in text_batches(frame["text"]):
                rows = pd.DataFrame([row(t) for t in texts], columns=["n", "signature", "prefix", "spread"])
                rows.insert(0, "doc_id", frame["doc_id"].iloc[at : at + len(texts)].to_numpy())
                at += len(texts)
                yield rows

    return documents.mapInPandas(reduce, "doc_id long, n long, signature string, prefix array<long>, spread binary")


def least_difference(a: np.ndarray, b: np.ndarray, depth: int = 3) -> int:
    """A lower bound on how many elements are in only one of two sorted sets."""
    if not depth or not len(a) or not len(b):
        return abs(len(a) - len(b))
    i = len(a) // 2
    j = int(np.searchsorted(b, a[i]))
    return least_difference(a[:i], b[:j], depth - 1) + least_difference(a[i:], b[j:], depth - 1)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap by ``percent`` of their union or more."""
    # With overlap o: 100 o >= percent (a + b - o), and a + b - 2 o elements are in one only.
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    if least_difference(a, b) > len(a) + len(b) - 2 * needed:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= needed


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar.

    Texts take about a third of the room of their shingles, so it is texts that move, and only those
    that a pair names. Rows that repeat a text don't repeat its pairs. Pairs come sorted by a, and a text
    that follows itself is not cut into shingles again.
    """

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingles, last, of_last = Shingler(width), None, None
        for batch in batches:
            out = []
            for one, other in zip(*batch):
                if one != last:
                    last, of_last = one, shingles(one)
                out.append(are_similar(of_last, shingles(other), percent))
            yield pd.Series(out, dtype=bool)

    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = stored(documents.join(named, "doc_id", "left_semi").distinct())
    one, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias("of_" + c)) for c in "ab")
    return pairs.join(other, "b").join(one, "a").where(similar("of_a", "of_b")).select("a", "b")


def _with_like_spread(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the suffix filter leaves."""
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("n").alias("n_" + c), F.col("spread").alias("spread_" + c)) for c in "ab")
    size = F.col("n_a") + F.col("n_b")
    # With overlap o: 100 o >= percent (size - o), and size - 2 o elements are in one set only.
    most = size - 2 * F.ceil(size * percent / (100 + percent))
    return pairs.join(other, "b").join(one, "a").where(spread_difference("spread_a", "spread_b") <= most).select("a", "b")


def _can_be_similar(i: Column, n: Column, j: Column, m: Column, percent: int) -> Column:
    """Length and positional filter for sets of n and m elements that share their i-th and j-th."""
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & ((F.least(n - i, m - j)) * (100 + percent) >= (n + m) * percent)
    )


def similarity_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links. A missing text is
    empty; a document without words has no link, not even to its like. Rows that share a
    doc_id count as one document. A row without doc_id takes no part and has no component.
    """
    spark = documents.sparkSession
    let_workers_import(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    with scratch_tables(spark, "similar") as stored:
        groups = _groups(documents, width, percent, stored)
        folder = new_work_dir(spark, "groups")
        groups.write.parquet(folder)
    return spark.read.schema(groups.schema).parquet(folder)


def _groups(documents: DataFrame, width: int, percent: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    sets = stored(shingle_sets(documents, width, percent))
    classes = (
        sets.where("n > 0 and doc_id is not null")
        .groupBy("signature").agg(F.min(F.struct("doc_id", "n", "prefix", "spread")).alias("first"))
        .select("signature", "first.*")
    )
    places = classes.select("doc_id", "n", F.posexplode("prefix").alias("i", "shingle"))
    shared = places.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1").select("shingle")
    places = stored(places.join(shared, "shingle"))
    first = places.groupBy("shingle").agg(F.min(F.struct("i", "n", "doc_id")).alias("first"))
    pairs = stored(
        places.join(first, "shingle")
        .where((F.col("first.doc_id") != F.col("doc_id")) & _can_be_similar(F.col("i"), F.col("n"), F.col("first.i"), F.col("first.n"), percent))
        .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    links = stored(_verified(stored(_with_like_spread(pairs, classes, percent)), documents, width, percent, stored))
    groups = connected_components(links)

    places = places.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = places.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle")
    places = stored(places.join(mixed, "shingle"))
    # Of two linked sets, the smaller one shares a shingle even within a prefix about half as long.
    short = places.where(F.col("i") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)))
    small, large = short.alias("s"), places.alias("l")
    done = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stored(
        small.join(large, F.col("s.shingle") == F.col("l.shingle"))
        .where(
            (F.struct("s.n", "s.doc_id") < F.struct("l.n", "l.doc_id"))
            & (F.col("s.component") != F.col("l.component"))
            & _can_be_similar(F.col("s.i"), F.col("s.n"), F.col("l.i"), F.col("l.n"), percent)
        )
        .select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b"))
        .distinct().join(done, ["a", "b"], "left_anti")
    )
    rest = stored(_with_like_spread(rest, classes, percent))
    groups = connected_components(links.unionByName(_verified(rest, documents, width, percent, stored)))

    members = classes.select("signature", F.col("doc_id").alias("id")).join(groups, "id", "left")
    members = members.select("signature", F.coalesce("component", "id").alias("component_id"))
    return sets.join(members, "signature", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
