"""Removal of lines that many sites share.

A footer, a menu or a licence line stands on many sites; what one site repeats is its own
matter, and so is a document that was copied to many sites: its lines are no boilerplate.
A line must therefore stand on many sites and also in as many texts that are no copies of
each other.

Lines are compared by a hash of their trimmed text. How many distinct sites a line has is
first estimated by HyperLogLog sketches, which merge by aggregation and stay small however
often a line occurs. Only lines that may reach the threshold are then counted exactly, and
only the texts that hold such lines are searched for near copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import free_name, scratch_tables
from tarmac.llm.similar import similarity_groups
from tarmac.session import new_work_dir

#: The sketch's size as a power of two; its standard error is about 3 %.
_SKETCH_BITS = 10
#: Lines whose estimate is lower than the threshold by more than this share are not counted.
_NEAR = 0.25
#: Texts are copies if their sets of shingles of so many words overlap by so many percent.
_COPY_WORDS, _COPY_PERCENT = 5, 80


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; NULL for a blank one."""
    line = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(line != "", F.xxhash64(line))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from files: Spark then knows their size, and moves no texts to join with few rows."""
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "lines")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def shared_lines(documents: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """Rows (text_key, line): hashes of the texts and of those of their lines that many sites share.

    Such a line is found on at least ``min_sites`` sites. It also has as many independent
    places, where a site's own texts are one place, and so are a text and its near copies on
    several sites. A missing site counts as one site of its own.
    """
    with scratch_tables(documents.sparkSession, "shared-lines") as stored:
        return _stored(_shared_lines(documents, min_sites, text, site, stored))


def _shared_lines(documents: DataFrame, min_sites: int, text: str, site: str, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    lines = stored(documents.select(
        F.xxhash64(text).alias("text_key"),
        F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
        F.explode(_lines(F.col(text))).alias("line"),
    ).withColumn("line", _line_hash(F.col("line"))).where("line is not null"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"))
    spread = spread.where(F.col("sites") >= (1 - _NEAR) * min_sites)
    places = stored(lines.join(stored(spread.select("line")), "line", "left_semi").distinct())
    enough = places.groupBy("line").agg(F.countDistinct("site").alias("sites"), F.countDistinct("text_key").alias("texts"))
    places = stored(places.join(enough.where(F.least("sites", "texts") >= min_sites).select("line"), "line", "left_semi"))

    # One row for each text: many sites may have the same, and it is compared with others once.
    holders = documents.select(F.xxhash64(text).alias("doc_id"), F.col(text).alias("text"))
    holders = stored(holders.join(stored(places.select(F.col("text_key").alias("doc_id")).distinct()), "doc_id", "left_semi").distinct())
    copies = similarity_groups(holders, _COPY_WORDS, _COPY_PERCENT).select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    independent = (
        places.join(copies, "text_key")
        .groupBy("line", "component_id").agg(F.min("site").alias("site"), F.max("site").alias("last"))
        .select("line", F.when(F.col("site") == F.col("last"), F.col("site")).otherwise(F.col("component_id").cast("string")).alias("place"))
        .groupBy("line").agg(F.countDistinct("place").alias("places"))
        .where(F.col("places") >= min_sites)
    )
    return places.join(independent, "line", "left_semi").select("text_key", "line").distinct()


def remove_shared_lines(documents: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source", removed: str = "n_removed_lines") -> DataFrame:
    """``documents`` without the lines that ``min_sites`` sites or more share (:func:`shared_lines`).

    All rows and columns stay, blank lines too; column ``removed`` with the number of lines
    taken out is added. A text that consists of such lines only becomes empty, a missing
    text stays missing.
    """
    key, found = free_name(documents, "text_key"), free_name(documents, "shared_lines")
    # Which of its lines to drop depends on the text alone, so equal texts share an entry.
    in_text = shared_lines(documents, min_sites, text, site).groupBy(F.col("text_key").alias(key)).agg(F.collect_set("line").alias(found))
    in_text = _stored(in_text)
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.coalesce(F.array_contains(F.col(found), _line_hash(x)), F.lit(False)))
    has_any = F.col(found).isNotNull()
    joined = documents.withColumn(key, F.xxhash64(text)).join(in_text, key, "left")
    kept_lines = free_name(joined, "kept_lines")
    joined = joined.withColumn(kept_lines, F.when(has_any, kept))
    return joined.select(
        *[F.when(has_any, F.array_join(kept_lines, "\n")).otherwise(F.col(text)).alias(c) if c == text else joined[c] for c in documents.columns],
        F.when(has_any, F.size(_lines(F.col(text))) - F.size(kept_lines)).otherwise(0).cast("long").alias(removed),
    )
