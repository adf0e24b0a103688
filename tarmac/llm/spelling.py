"""Rare words that are one letter off a much more frequent word, grouped under it.

Words with an edit distance of one are found with asymmetric chunks. A word is cut into two
disjoint chunks, its halves. An inserted, deleted or replaced character changes one of them
and leaves the other whole, and that one is found again in the other word, in the same place
or one further on. So the shorter word is looked up by its chunks, the longer one by its grams
in the places where such a chunk can be, and only words that share a chunk are compared.

Many words share a half, such as a common beginning. The changed chunk is therefore cut in two
again, and the key of a look-up holds the part of it that the edit left whole as well: all of the word but
a quarter. Grams in other places than within one of a chunk's can't match and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_root

c = F.col
#: A word is cut into so many parts, two for each chunk; an edit changes one of them.
PARTS = 4


def words_in(text: Column, least_length: int = 7) -> Column:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text that have ``least_length`` or more.

    Only A-Z are lower-cased. A missing text has none.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(f"([a-zÀ-ÿ]{{{least_length},}})"), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def _keys(word: Column, length: Column, more: int) -> Column:
    """Digests of a word without one of its parts, for each part.

    ``length`` is that of the shorter word of a pair, whose parts count. ``more`` characters are
    taken out besides the part's own: those that the longer word has more.
    """
    edges = [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]
    rest = [F.concat(F.substring(word, F.lit(1), edges[i]), F.lit(" "), F.substring(word, edges[i + 1] + (1 + more), length)) for i in range(PARTS)]
    return F.array(*[F.xxhash64(length, F.lit(i), text) for i, text in enumerate(rest)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, a_n, b, b_n) of rows (word, n) whose words are one edit apart, each pair once.

    ``a`` is the shorter word or, of two equally long ones, the first in binary order. Words must be distinct.
    """
    length = F.char_length("word")
    shorter = words.select(c("word").alias("a"), c("n").alias("a_n"), F.posexplode(_keys(c("word"), length, 0)).alias("part", "key"))
    grams = lambda more: F.transform(_keys(c("word"), length - more, more), lambda key: F.struct(F.lit(more).alias("more"), key.alias("key")))
    longer = words.select(c("word").alias("b"), c("n").alias("b_n"), F.inline(F.concat(grams(0), grams(1))))
    found = shorter.join(longer, "key").where(
        (F.char_length("b") == F.char_length("a") + c("more")) & ((c("more") == 1) | (c("a") < c("b"))) & (F.levenshtein("a", "b", 1) == 1)
    )
    # A character inserted beside an equal one leaves several parts whole: the first counts.
    same = F.array_position(F.zip_with(_keys(c("a"), F.char_length("a"), 0), _keys(c("b"), F.char_length("a"), 1), lambda x, y: x == y), True)
    return found.where((c("more") == 0) | (same == c("part") + 1)).select("a", "a_n", "b", "b_n")


def spelling_groups(words: DataFrame, least_count: int = 2, times: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n): each word with the frequent form that it is a variant of.

    ``words`` has a column ``word`` with a row for each occurrence; missing words don't count. Kept
    are words with ``least_count`` or more occurrences, ``n``. ``n_near`` is the number of
    kept words one edit away. ``form`` is the most frequent of them, on ties the first in binary
    order, if it occurs at least ``times`` (2 or more) as often as the word; else it is NULL, and
    so is its count ``form_n``. ``root`` is where the forms of forms end, the word itself if it has no form.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    kept = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n")).where(c("n") >= least_count)
    pairs = near_words(kept)
    sides = F.inline(F.array(
        F.struct(c("a").alias("word"), c("b").alias("near"), c("b_n").alias("near_n")),
        F.struct(c("b").alias("word"), c("a").alias("near"), c("a_n").alias("near_n")),
    ))
    best = F.min(F.struct((-c("near_n")).alias("order"), "near")).alias("best")
    near = pairs.select(sides).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = kept.join(near, "word", "left").withColumn("form_n", F.when(-c("best.order") >= times * c("n"), -c("best.order")))
    found = found.select(
        "word", F.when(c("form_n").isNotNull(), c("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n",
    )
    return _with_roots(found)


def _with_roots(found: DataFrame) -> DataFrame:
    """Add ``root``: in each round all words look up at once where the word reached so far leads.

    A form is at least twice as frequent as its word, so no chain is longer than a count has bits,
    and each round doubles the steps taken. Rounds are cut from their lineage with checkpoint().
    """
    work_root(found.sparkSession)
    found = found.checkpoint()
    links = found.where("form IS NOT NULL").select("word", c("form").alias("root"))
    moved = True
    while moved:
        further = links.select(c("word").alias("root"), c("root").alias("next"))
        reached = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), c("next").isNotNull().alias("moved"))
        reached = reached.checkpoint()
        moved = not reached.where("moved").isEmpty()
        links = reached.drop("moved")
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
