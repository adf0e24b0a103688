"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Generators with high recall propose further spans,
overlapping ones too: any grouped number, any address-like word. Boosted trees then judge a
proposal by its format and context. They learn from the proposals that strict spans cover,
without seeing the mark that makes a span strict (the plus sign, the check digit), and so
recognise the same thing written otherwise. Which score suffices for redaction is calibrated
on documents that the trees have not seen.

All of this is built from column expressions. Learning sees only counts by feature values,
of which there are a bounded number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import trees
from tarmac.llm.columns import free_name

#: Strict patterns by kind. Possessive quantifiers and look-behinds do not change what is
#: found; they keep long runs of digits or letters from being scanned again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this cannot match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Proposals: numbers in groups of digits, and words with a sign that stands for "at".
PROPOSED = {
    "number": r"(?<![0-9A-Za-z.,])\(?[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+(?![0-9A-Za-z])",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]++",
}
_BLOCK = 256
_MATCHES = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, though ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str, needs: str = "") -> Column:
    """Matches from left to right as structs (start, end, match, before, after).

    Positions count characters from 0, the end is exclusive. before and after are the last
    characters ahead of the match and the first behind it.
    """
    add = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)

    # A match starts after all earlier gaps and matches. Sums over whole blocks keep that from
    # growing with the square of their number.
    def with_steps(x: Column) -> Column:
        return _once(F.struct(x["found"], x["gaps"], F.zip_with(x["gaps"], x["found"], lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0))).alias("steps")), with_blocks)

    def with_blocks(x: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(x["found"]) / _BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: add(F.slice(x["steps"], b * _BLOCK + 1, _BLOCK)))
        return _once(F.struct(x["found"], x["gaps"], x["steps"], blocks.alias("blocks")), places)

    def places(x: Column) -> Column:
        def place(match: Column, i: Column) -> Column:
            block, gap = F.floor(i / _BLOCK).cast("int"), F.get(x["gaps"], i)
            start = add(F.slice(x["blocks"], 1, block)) + add(F.slice(x["steps"], block * _BLOCK + 1, i % _BLOCK)) + F.length(gap)
            return _once(start, lambda at: F.struct(
                at.alias("start"), (at + F.length(match)).alias("end"), match.alias("match"),
                F.right(gap, F.lit(12)).alias("before"), F.left(F.get(x["gaps"], i + 1), F.lit(1)).alias("after"),
            ))

        return F.transform(x["found"], place)

    matches = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    some = text.contains(needs) if needs else F.lit(True)
    return F.when(some & text.rlike(pattern), _once(matches, with_steps)).otherwise(F.array().cast(_MATCHES))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    size = F.length(digits)

    def weigh(total: Column, i: Column) -> Column:
        digit = F.substring(digits, size - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), weigh) % 10 == 0


def _is_strict(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def strict_spans(documents: DataFrame, text: str = "text", spans: str = "strict") -> DataFrame:
    """``documents`` with an array of (start, kind, end), by start and then kind.

    ``kind`` is a position in ``STRICT``. Each kind's matches are leftmost and do not overlap;
    one that fails its check is dropped and not tried again from within. Kinds may overlap.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    names = {kind: free_name(documents, "found_" + kind) for kind in STRICT}
    rows = documents.withColumns({names[kind]: located(value, pattern, _NEEDS[kind]) for kind, pattern in STRICT.items()})
    kept = [
        F.transform(
            F.filter(names[kind], lambda x: _is_strict(kind, x["match"])),
            lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("kind"), x["end"].alias("end")),
        )
        for i, kind in enumerate(STRICT)
    ]
    return rows.withColumn(spans, F.array_sort(F.concat(*kept))).drop(*names.values())


def _features(form: int, x: Column) -> Column:
    """Format and context of a proposal, as small whole numbers."""
    match, count = x["match"], F.length(_digits(x["match"]))
    has = lambda pattern: match.rlike(pattern).cast("int")
    code = lambda c: F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"[\p{L}\p{N}]"), 2).when(c.rlike("[.,;:!?)]"), 3).otherwise(4)
    groups = F.size(F.split(match, "[^0-9]+"))
    return F.array(
        F.lit(form),
        F.least(count, F.lit(20)) if form == 0 else F.lit(0),
        F.least(groups, F.lit(6)) if form == 0 else F.lit(0),
        has(r"[(]") if form == 0 else has(r"[^A-Za-z0-9].*\.[A-Za-z]{2,}$"),
        has("-"),
        has(r"\."),
        code(F.right(F.regexp_replace(x["before"], r"[+]$", ""), F.lit(1))),
        code(x["after"]),
        x["before"].rlike(r"(?i)(tel|fon|phone|call|fax|mail|card|ip)\W*$").cast("int"),
    )


def _proposals(documents: DataFrame, text: str, strict: str, proposals: str) -> DataFrame:
    """``documents`` with an array of (start, end, features, known): known if a strict span meets it."""
    value = F.coalesce(F.col(text), F.lit(""))
    names = [free_name(documents, "proposed_" + form) for form in PROPOSED]
    rows = documents.withColumns({n: located(value, p) for n, p in zip(names, PROPOSED.values())})

    def judge(form: int, strict: Column) -> Callable[[Column], Column]:
        return lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), _features(form, x).alias("features"),
            F.exists(strict, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])).alias("known"),
        )

    # Fewer than seven digits identify nobody.
    long_enough = lambda x: F.length(_digits(x["match"])) >= 7
    number, address = F.filter(names[0], long_enough), F.col(names[1])
    found = _once(F.col(strict), lambda s: F.concat(F.transform(number, judge(0, s)), F.transform(address, judge(1, s))))
    return rows.withColumn(proposals, found).drop(*names)


@dataclass
class Judge:
    """Boosted trees over a proposal's features, and the sum from which it is redacted."""

    trees: list[trees.Tree]
    threshold: float

    def accepts(self, features: Column) -> Column:
        columns = [F.get(features, F.lit(i)) for i in range(9)]
        return sum((trees.compiled(t, columns) for t in self.trees), F.lit(0.0)) >= self.threshold


def fit_judge(x: np.ndarray, known: np.ndarray, other: np.ndarray, held: np.ndarray, precision: float, rounds: int = 12) -> Judge:
    """Fit to counts by feature row of proposals that are known to be personal data and others.

    ``held`` marks the rows kept for calibration. The threshold is the least one from which on
    the share of known ones among those rows is ``precision``; without any, nothing passes.
    """
    both, margin, grown = known + other, np.zeros(len(x)), []
    for _ in range(rounds):
        part = ~held & (both > 0)
        residual = known / np.maximum(both, 1) - 1 / (1 + np.exp(-margin))
        tree = trees.fit(x[part], residual[part], both[part], 3, range(x.shape[1]))
        grown.append(tree)
        margin += 3 * trees.predict(tree, x)
    total = sum(trees.predict(t, x) for t in grown)
    threshold = np.inf
    for cut in np.unique(total[held])[::-1]:
        above = held & (total >= cut)
        if known[above].sum() < precision * both[above].sum():
            break
        threshold = float(cut) - 1e-9
    return Judge(grown, threshold)


def learn_judge(documents: DataFrame, precision: float = 0.98, text: str = "text") -> Judge:
    """Fit the trees to all proposals in ``documents``."""
    rows = _proposals(strict_spans(documents.select(text), text), text, "strict", "proposals")
    counts = (
        rows.select((F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("held"), F.explode("proposals").alias("p"))
        .groupBy("held", "p.features").agg(F.sum(F.col("p.known").cast("long")).alias("known"), F.count("*").alias("n"))
        .orderBy("held", "features").collect()
    )
    if not counts:
        return Judge([], float("inf"))
    x = np.array([r.features for r in counts], float)
    known, n = (np.array([r[c] for r in counts], float) for c in ("known", "n"))
    return fit_judge(x, known, n - known, np.array([r.held for r in counts]), precision)


def personal_data(documents: DataFrame, judge: Judge, text: str = "text", strict: str = "strict", spans: str = "spans") -> DataFrame:
    """``documents`` with strict spans and with all spans, both arrays of (start, kind, end).

    An accepted proposal has the kind after the strict ones ("other") and meets no strict
    span. Positions count characters. A missing or empty text has no spans.
    """
    proposals = free_name(documents, "proposals")
    rows = _proposals(strict_spans(documents, text, strict), text, strict, proposals)
    more = F.transform(
        F.filter(proposals, lambda x: ~x["known"] & judge.accepts(x["features"])),
        lambda x: F.struct(x["start"].alias("start"), F.lit(len(STRICT)).alias("kind"), x["end"].alias("end")),
    )
    return rows.withColumn(spans, F.array_sort(F.concat(strict, more))).drop(proposals)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*STRICT, "other")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
