"""Long byte strings that occur more than once, found with enhanced suffix arrays.

A string of ``min_bytes`` or more that starts at two places of a corpus, be it in one
document or in two, is a repeat. One suffix array over a whole corpus does not fit a task,
so the corpus is first cut such that equal strings land together:

1. Every window of ``min_bytes`` bytes has an anchor, the 16 bytes in it with the least hash.
   Neighbouring windows mostly share one; a *stretch* is a run of windows with one anchor.
   Equal windows have equal anchors, so only stretches of one anchor need comparing.
2. An anchor found once has no repeats. Equal stretches are one string with several
   occurrences, and are compared with others once. Every window reaches far to the left or to the
   right of its anchor, so a stretch that has neither half in common with another one is left out.
3. The differing stretches of an anchor go to one task. It sorts their suffixes, takes the
   common prefixes of neighbours, and scans them with a stack for the tree of intervals that
   share a prefix. An interval whose occurrences have different bytes before them can't be
   extended to the left: it is a maximal repeat, with all its occurrences.

An anchor with very many differing stretches (the edge of a passage that half the corpus
quotes) would be too much for a task. Its windows are counted by hash instead, in ranges. All windows
of a range hold its core and lie in its hull. Where the core is found once, no window of the range
repeats; where the hull is found again, all do. Only ranges between the two are divided further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tarmac.llm.columns import free_name, let_workers_import
from tarmac.session import work_root

_GRAM = 16
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: Differing stretches of one anchor that a suffix array takes in.
MAX_STRETCHES = 200
#: Parts into which a range of windows is divided.
_SPLIT = 8
#: Bytes of stretches that a task compares at a time, if an anchor has no more.
_BATCH_BYTES = 1 << 20


def _powers(base: int) -> np.ndarray:
    out = np.full(2 * _SEGMENT, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


class Hashes:
    """Hashes of the 16 bytes at every position of ``data``, and of any longer part of it."""

    def __init__(self, data: bytes):
        if not _POWERS:
            _POWERS.extend((_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))))
        n = max(0, len(data) - _GRAM + 1)
        eight = np.ndarray((n + 8 if n else 0,), "<u8", data, strides=(1,))
        grams = eight[:n] * np.uint64(0xD6E8FEB86659FD93) + eight[8:] * np.uint64(0xA0761D6478BD642F)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xE7037ED1A0B428DB)
        grams ^= grams >> np.uint64(29)
        self.grams = grams
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(grams * _POWERS[0][:n], out=self.sums[1:])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], each at least 16 bytes long."""
        found = (self.sums[end - _GRAM + 1] - self.sums[start]) * _POWERS[1][start]
        return (found ^ found >> np.uint64(31)).view(np.int64)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive elements."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: n - width + 1], up_to[width - 1 : n])


def stretches(texts: list[bytes], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Rows (text, anchor, stretch, left, right, start, length) that cover every window of each text.

    ``left`` and ``right`` are hashes of the anchor with half of what else is in a window, before or
    behind it. Stretches with a window in common have one of them in common.
    Short texts are worked on together and long ones in overlapping parts.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for first in range(0, len(text) - min_bytes + 1, _SEGMENT - min_bytes):
            part = text[first : first + _SEGMENT - 1]
            if size + len(part) >= _SEGMENT:
                yield _stretches_of_parts(parts, min_bytes)
                parts, size = [], 0
            parts.append((i, first, part))
            size += len(part)
    if parts:
        yield _stretches_of_parts(parts, min_bytes)


def _stretches_of_parts(parts: list[tuple[int, int, bytes]], min_bytes: int) -> pd.DataFrame:
    hashes = Hashes(b"".join(part for _, _, part in parts))
    # The position in the low bits tells where the least is, and that the leftmost wins.
    low = np.uint64(_SEGMENT - 1)
    packed = hashes.grams & ~low | np.arange(len(hashes.grams), dtype=np.uint64)
    anchor = (sliding_minimum(packed, min_bytes - _GRAM + 1) & low).astype(np.int64)
    sizes = np.array([len(part) for _, _, part in parts])
    ends = np.cumsum(sizes)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1]:
        inside[end - min_bytes + 1 : end] = False
    window = np.flatnonzero(inside)
    new = np.append(True, (np.diff(anchor[window]) != 0) | (np.diff(window) != 1))
    start = window[new]
    end = window[np.append(np.flatnonzero(new)[1:] - 1, len(window) - 1)] + min_bytes
    at, half = anchor[start], (min_bytes - _GRAM) // 2
    stretch = hashes.parts(start, end)
    # Where a stretch doesn't reach that far, its own hash stands for the half, which no other one has.
    left = np.where(at - half >= start, hashes.parts(np.maximum(at - half, start), at + _GRAM), stretch)
    right = np.where(at + _GRAM + half <= end, hashes.parts(at, np.minimum(at + _GRAM + half, end)), stretch)
    own = np.searchsorted(ends, start, "right")
    text, first = (np.array([p[k] for p in parts])[own] for k in (0, 1))
    return pd.DataFrame({
        "text": text, "anchor": hashes.grams[at].view(np.int64), "stretch": stretch, "left": left, "right": right,
        "start": start - (ends - sizes)[own] + first, "length": end - start,
    })


def _common_prefix(data: bytes, i: int, j: int, most: int) -> int:
    """Length of the common prefix, up to ``most``, of what starts at i and at j."""
    a, b = (np.frombuffer(data, np.uint8, most, at) for at in (i, j))
    differ = a != b
    at = int(differ.argmax())
    return at if differ[at] else most


def maximal_repeats(texts: list[bytes], min_bytes: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of the texts: its length, and all its occurrences (text, start).

    A text's edge counts as a byte unlike any other.
    """
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    windows = [np.arange(e - len(t), e - min_bytes + 1) for e, t in zip(ends, texts) if len(t) >= min_bytes]
    if not windows:
        return []
    starts = np.concatenate(windows)
    owner = np.searchsorted(ends, starts, "right")
    before = np.frombuffer(data, np.uint8)[starts - 1].astype(np.int64)
    at_edge = starts == ends[owner] - np.array([len(t) for t in texts])[owner]
    before[at_edge] = -1 - np.flatnonzero(at_edge)

    # Suffixes whose window occurs once are in no interval this deep, and where the same byte
    # precedes all its occurrences, so it does in every interval below.
    _, same = np.unique(Hashes(data).parts(starts, starts + min_bytes), return_inverse=True)
    least, most = np.full(same.max() + 1, 1 << 60), np.full(same.max() + 1, -(1 << 60))
    np.minimum.at(least, same, before)
    np.maximum.at(most, same, before)
    chosen = np.flatnonzero(least[same] < most[same])
    chosen = sorted(chosen.tolist(), key=lambda k: data[starts[k] : ends[owner[k]]])

    # Interval scan: the stack holds open intervals (prefix length, first suffix).
    found, open_ = [], []
    left = [int(before[k]) for k in chosen]
    changes = np.concatenate([[0], np.cumsum(np.diff(left) != 0)]) if left else []
    for right in range(1, len(chosen) + 1):
        shared = 0
        if right < len(chosen):
            a, b = chosen[right - 1], chosen[right]
            shared = _common_prefix(data, starts[a], starts[b], int(min(ends[owner[a]] - starts[a], ends[owner[b]] - starts[b])))
            shared = shared if shared >= min_bytes else 0
        first = right - 1
        while open_ and open_[-1][0] > shared:
            length, first = open_.pop()
            if changes[right - 1] > changes[first]:
                members = chosen[first:right]
                found.append((length, [(int(owner[k]), int(starts[k] - ends[owner[k]] + len(texts[owner[k]]))) for k in members]))
        if shared and (not open_ or open_[-1][0] < shared):
            open_.append((shared, first))
    return found


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted disjoint spans (start, end) that cover the same; touching ones become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def ranges_of(rows: pd.DataFrame, min_bytes: int, width: int) -> pd.DataFrame:
    """Ranges of ``width`` windows of each stretch, with hashes of their cores and hulls.

    A window is numbered by how far it begins before the anchor, so equal windows have one number.
    ``rows`` (anchor, stretch, bytes, ranges) name the first numbers of the ranges, _SPLIT times as wide,
    to be divided. ``start`` and ``end`` tell what of the stretch the hull covers.
    """
    sizes = rows["bytes"].map(len).to_numpy()
    first = np.cumsum(sizes) - sizes
    hashes = Hashes(b"".join(rows["bytes"]))
    owner = np.repeat(np.arange(len(rows)), sizes)[: len(hashes.grams)]
    at = np.flatnonzero(hashes.grams.view(np.int64) == rows["anchor"].to_numpy()[owner])
    at = at[np.unique(owner[at], return_index=True)[1]]  # the anchor is the first such place

    own = np.repeat(np.arange(len(rows)), rows["ranges"].map(len) * _SPLIT)
    low = np.add.outer(np.concatenate(rows["ranges"].to_numpy()), np.arange(_SPLIT) * width).ravel()
    high = np.minimum(low + width - 1, min_bytes - _GRAM)
    most = (at - first)[own]
    least = most - sizes[own] + min_bytes
    inside = (low <= high) & (low <= most) & (high >= least)
    own, low, high, most, least = (x[inside] for x in (own, low, high, most, least))
    whole, stretch = (low >= least) & (high <= most), rows["stretch"].to_numpy()[own]
    start, end = most - np.minimum(high, most), most - np.maximum(low, least) + min_bytes
    # A stretch that ends within the range has a hull of its own.
    hull = np.where(whole, hashes.parts(first[own] + start, first[own] + end), stretch)
    return pd.DataFrame({
        "anchor": rows["anchor"].to_numpy()[own], "stretch": stretch, "low": low,
        "core": hashes.parts(at[own] - low, at[own] - high + min_bytes), "hull": hull, "start": start, "end": end,
    })


def _repeats_by_suffix_array(frames: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Covered spans of each stretch; the rows of an anchor follow each other."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(rows))]
        for length, places in maximal_repeats(rows["bytes"].tolist(), min_bytes):
            for k, start in places:
                spans[k].append((start, start + length))
        out = rows[["anchor", "stretch"]].assign(spans=[merged(np.array(s)).ravel() if s else None for s in spans])
        return out[out.spans.notna()]

    waiting = None
    for frame in frames:
        rows = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        while len(rows):
            ends = np.flatnonzero(np.diff(rows["anchor"].to_numpy())) + 1  # where a new anchor begins
            if not len(ends):
                break
            size = rows["bytes"].map(len).cumsum().to_numpy()
            cut = ends[max(0, int(np.searchsorted(size[ends - 1], _BATCH_BYTES, "right")) - 1)]
            yield solve(rows.iloc[:cut])
            rows = rows.iloc[cut:].reset_index(drop=True)
        waiting = rows
    if waiting is not None and len(waiting):
        yield solve(waiting)


def _repeats_by_count(stretches: DataFrame, min_bytes: int) -> DataFrame:
    """Covered span of each stretch (anchor, stretch, bytes) that has a window in common with another one of its anchor."""
    width = _SPLIT
    while width < min_bytes - _GRAM + 1:
        width *= _SPLIT
    divided, covered = stretches.withColumn("ranges", F.array(F.lit(0).cast("long"))), []
    while width > 1:
        width //= _SPLIT

        def divide(frames: Iterator[pd.DataFrame], width: int = width) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), 1000):
                    yield ranges_of(frame.iloc[at : at + 1000], min_bytes, width)

        ranges = divided.mapInPandas(divide, "anchor long, stretch long, low long, core long, hull long, start long, end long").checkpoint()
        # One stretch stands for all with the same hull when others are compared with them.
        hulls = ranges.groupBy("anchor", "low", "core", "hull").agg(F.count("*").alias("n"), F.min("stretch").alias("stretch"))
        covered.append(ranges.join(hulls.where("n > 1").select("anchor", "low", "hull"), ["anchor", "low", "hull"]).select("anchor", "stretch", "start", "end"))
        cores = hulls.groupBy("anchor", "low", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        unclear = hulls.join(cores, ["anchor", "low", "core"]).groupBy("anchor", "stretch").agg(F.collect_list("low").alias("ranges"))
        divided = stretches.join(unclear, ["anchor", "stretch"])
    # Windows of a stretch overlap, so the first and the last that repeat tell what is covered.
    return reduce(DataFrame.unionByName, covered).groupBy("anchor", "stretch").agg(F.array(F.min("start"), F.max("end")).alias("spans"))


def repeated_spans(documents: DataFrame, min_bytes: int = 400, spans: str = "repeats") -> DataFrame:
    """``documents`` with a column of the byte spans that are covered by repeats.

    ``spans`` is an array of start, end, start, end, ... in UTF-8 bytes, sorted and disjoint,
    NULL if there are none. Whether a string repeats is judged on the texts as given, so all
    occurrences are reported, the first one too. A missing text is empty. Rows that repeat
    are places of their own. ``min_bytes`` is at least 32.
    """
    work_root(documents.sparkSession)
    let_workers_import(documents.sparkSession)
    # Equal texts have equal repeats, so rows are told apart by id and text; without an id, by text.
    doc, text_key = free_name(documents, "repeat_doc"), free_name(documents, "repeat_text")
    documents = documents.withColumn(doc, F.coalesce(F.col("doc_id").cast("long"), F.lit(0))).withColumn(text_key, F.xxhash64("text"))
    texts = documents.select(F.col(doc).alias("doc"), F.col(text_key).alias("text_key"), F.col("text")).where(F.octet_length("text") >= min_bytes)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in stretches([text.encode("utf-8") for text in frame["text"]], min_bytes):
                rows = part.pop("text").to_numpy()
                yield part.assign(doc=frame["doc"].to_numpy()[rows], text_key=frame["text_key"].to_numpy()[rows])

    found = texts.mapInPandas(cut, "anchor long, stretch long, left long, right long, start long, length long, doc long, text_key long").checkpoint()
    anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("stretch") < F.max("stretch")).alias("differ"))
    found = found.join(anchors.where("times > 1").drop("times"), "anchor").checkpoint()

    # One occurrence of each differing stretch lends its bytes.
    kinds = found.where("differ").groupBy("anchor", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "text_key", "start", "length")).alias("place"),
        F.array_distinct(F.array(F.min("left"), F.min("right"))).alias("halves"),
    )
    halves = kinds.select("anchor", "stretch", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    alike = kinds.drop("halves").join(halves.join(common, "half", "left_semi"), ["anchor", "stretch"], "left_semi").checkpoint()
    sizes = alike.groupBy("anchor").agg((F.count("*") > MAX_STRETCHES).alias("crowded"))
    places = alike.join(sizes, "anchor").select("anchor", "stretch", "times", "crowded", "place.*")
    places = places.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "stretch", "times", "crowded", "start", "length")).alias("places"))
    lent = (
        texts.join(places, ["doc", "text_key"])
        .select(F.encode("text", "utf-8").alias("data"), F.explode("places").alias("p"))
        .select("p.anchor", "p.stretch", "p.times", "p.crowded", F.substring("data", F.col("p.start").cast("int") + 1, F.col("p.length").cast("int")).alias("bytes"))
        .checkpoint()
    )
    by_array = (
        lent.where("not crowded").select("anchor", "stretch", "bytes").dropDuplicates(["anchor", "stretch"])
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(lambda frames: _repeats_by_suffix_array(frames, min_bytes), "anchor long, stretch long, spans array<long>")
    )

    crowded = lent.where("crowded").select("anchor", "stretch", "bytes").dropDuplicates(["anchor", "stretch"])
    by_count = _repeats_by_count(crowded, min_bytes)
    whole = F.array(F.lit(0).cast("long"), F.col("length"))
    several = kinds.where("times > 1").select("anchor", "stretch", F.lit(True).alias("several"))
    partly = (
        found.where("differ").join(by_array.unionByName(by_count), ["anchor", "stretch"], "left").join(several, ["anchor", "stretch"], "left")
        .withColumn("spans", F.when(F.col("several"), whole).otherwise(F.col("spans")))
    )
    covered = (
        found.where("not differ").withColumn("spans", whole).select("doc", "text_key", "start", "spans")
        .unionByName(partly.where("spans is not null").select("doc", "text_key", "start", "spans"))
        .groupBy("doc", "text_key").agg(F.flatten(F.collect_list(F.transform("spans", lambda x: x + F.col("start")))).alias(spans))
    )

    @F.pandas_udf("array<long>")
    def merge(batch: pd.Series) -> pd.Series:
        return batch.map(lambda x: merged(np.asarray(x).reshape(-1, 2)).ravel())

    covered = covered.select(F.col("doc").alias(doc), F.col("text_key").alias(text_key), merge(spans).alias(spans))
    return documents.join(covered, [doc, text_key], "left").drop(doc, text_key)


@F.pandas_udf(BinaryType())
def without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The UTF-8 bytes of a text without the given spans; they may end inside a character."""

    def cut(text: str | None, spans: np.ndarray | None) -> bytes:
        data = (text or "").encode("utf-8")
        if spans is None:
            return data
        edges = [0, *spans, len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)
