"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a maximal stretch of words with a smallest period q (words q apart are equal) that
holds its period at least four times. They are found with string synchronising sets. For a
scale t, every window of t words has a pseudo-random number that depends on its words alone,
and a position is selected if the least number among its window and the next t ones is at
either end. Selected positions are few, yet equal surroundings select equal positions. So in a
run with a period from t to 2t, positions one period apart are selected together, and the
distance from one to the next with the same 2t words is the period. Each such pair proposes a
run, whose words are then compared. With the scales 8, 16, 32, ... every period has its turn.

Windows that lie in a run of a much shorter period would all be selected, so they are left
out; those runs are known by then. Periods below 8 are found by comparing each word with the
one so many places on.

Texts are worked on in batches laid end to end, longest first, with a mark between two texts
that equals no word. A scale then looks at the first part of the batch only, where texts are
long enough. A text is never split, so a Python worker needs memory in proportion to its
longest text: about 200 bytes a word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.columns import let_workers_import, text_batches

#: Times that a run holds its period, at least.
REPETITIONS = 4
#: Periods below this are found by comparing words directly.
SMALL = 8
_NEVER = np.uint64(2**64 - 1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pseudo-random numbers that depend on both arrays and their order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _least_ahead(x: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` neighbours, by the position of the first."""
    padded = np.full(-(-len(x) // size) * size, _NEVER)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, size)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - size + 1
    return np.minimum(to_end[:n], from_start[size - 1 : size - 1 + n])


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, min(SMALL, len(words))):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (REPETITIONS - 1) * period
        starts, ends = starts[long], ends[long]
        for part in range(1, period // 2 + 1):
            if period % part == 0 and len(starts):
                once = starts[:, None] + np.arange(period)
                new = (words[once] != words[once + part]).any(axis=1)
                starts, ends = starts[new], ends[new]
        runs += [(s, e + period, period) for s, e in zip(starts.tolist(), ends.tolist())]
    return runs


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements in which two arrays agree."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def _proposed_runs(words: np.ndarray, selected: np.ndarray, context: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """Runs with a period from ``scale`` to twice that, from selected positions and their contexts."""
    order = np.argsort(context, kind="stable")
    at, same = selected[order], np.diff(context[order]) == 0
    period = np.diff(at)
    fits = same & (period >= scale) & (period < 2 * scale)
    at, period = at[:-1][fits], period[fits]
    runs, last, end = [], 0, 0
    for i in np.lexsort((at, period)).tolist():
        x, q = int(at[i]), int(period[i])
        if q == last and x < end:
            continue  # in the run that was just found
        end = x + _equal_words(words[x:], words[x + q :])
        start = x - _equal_words(words[:x][::-1], words[: x + q][::-1])
        last = q
        if end + q - start >= REPETITIONS * q:
            runs.append((start, end + q, q))
    return runs


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in ``words``, numbers that stand for words.

    Texts lie end to end, longest first. ``lengths`` has the length of each, including the
    number after it that occurs nowhere else.
    """
    runs = _small_periods(words)
    ends = np.cumsum(lengths)
    scale, window = 1, _mixed(words.astype("u8"), np.zeros(len(words), "u8"))
    while True:
        n = int(ends[np.count_nonzero(lengths > REPETITIONS * scale) - 1]) if len(lengths) and lengths[0] > REPETITIONS * scale else 0
        if not n:
            return runs
        words, window = words[:n], window[:n]
        # Windows that reach over a text's end hold its mark, so they equal no other.
        context = _mixed(window, np.roll(window, -scale))
        if scale >= SMALL:
            number = window.copy()
            inside = np.zeros(n + 1, "i8")
            for start, end, period in runs:
                if REPETITIONS * period <= scale <= end - start and start < n:
                    inside[start] += 1
                    inside[end - scale + 1] -= 1
            number[np.cumsum(inside[:-1]) > 0] = _NEVER
            least = _least_ahead(number, scale + 1)
            ends_hold_it = (number[: len(least)] == least) | (number[scale:] == least)
            selected = np.flatnonzero(ends_hold_it & (least != _NEVER))
            runs += _proposed_runs(words, selected, context[selected], scale)
        scale, window = 2 * scale, context


def _in_texts(texts: list[str], least: int) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Per text, its runs of ``least`` words or more as (start, length, period), and the text without repetitions."""
    words = [text.encode("utf-8").split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(words[i]))
    lengths = np.array([len(words[i]) + 1 for i in order])
    ends = np.cumsum(lengths)
    flat = np.empty(int(ends[-1]), object)
    for i, end in zip(order, ends.tolist()):
        flat[end - len(words[i]) - 1 : end - 1] = words[i]
        flat[end - 1] = end  # a number, not a word: the mark after a text
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in find_runs(pd.factorize(flat)[0], lengths):
        if end - start >= least:
            k = int(np.searchsorted(ends, start, "right"))
            runs[order[k]].append((start - int(ends[k] - lengths[k]), end - start, period))
    kept = []
    for found, own in zip(runs, words):
        found.sort(key=lambda run: (run[0], run[2]))
        if found:
            drop = np.zeros(len(own), bool)
            for start, length, period in found:
                drop[start + period : start + length] = True
            own = [own[i] for i in np.flatnonzero(~drop)]
        kept.append(b" ".join(own).decode("utf-8"))
    return runs, kept


def repetitions(spark: SparkSession, text: Column, least_words: int = 6) -> Column:
    """Struct (runs, collapsed) of a text; words are what lies between ASCII white space.

    ``runs`` is an array of (start, length, period) in words, by start and then period, with
    all maximal runs of at least ``least_words`` words that hold their smallest period four
    times or more. ``collapsed`` is the text's words joined by single spaces, where each run
    keeps its first period only. A missing text, or one without words, has no runs and an
    empty ``collapsed``.
    """
    let_workers_import(spark)
    run = "struct<start: bigint, length: bigint, period: bigint>"

    @F.arrow_udf(f"struct<runs: array<{run}>, collapsed: string>")
    def found(column: pa.Array) -> pa.Array:
        runs, kept = [], []
        for texts in text_batches(column.to_pylist()):
            more = _in_texts(texts, least_words)
            runs += more[0]
            kept += more[1]
        flat = np.array([r for own in runs for r in own], "i8").reshape(-1, 3)
        offsets = np.cumsum([0, *map(len, runs)]).astype("i4")
        parts = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), parts), pa.array(kept, "string")], ["runs", "collapsed"])

    return found(F.coalesce(text, F.lit("")))
