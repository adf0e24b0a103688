"""From raw documents to token ids, in five stages.

``STAGES`` lists (name, function). A function takes (spark, docs, tables_dir) and returns the
documents that it keeps; :func:`run` writes each stage's result as Parquet and hands it to the
next. A stage can also be run by itself: each applies the session settings that keep workers small. All stages but the last return the columns of ``documents``; the mixture adds each document's place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import boilerplate, byte_pairs, language, mixing, similar
from tarmac.llm.columns import free_name
from tarmac.session import configure, new_work_dir

#: A document whose likeliest language is less probable than this is in none.
MIN_LANGUAGE_SCORE = 0.4
#: Column with a document's place in the mixture of sources.
POSITION = "position"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus names: without letters, or gibberish.

    Where the corpus names no language there is nothing to learn from, and all with letters stay.
    """
    configure(spark)
    found = free_name(docs, "found_language")
    tagger = language.learn(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = docs.withColumn(found, language.identify(spark, F.col("text"), tagger))
    known = (F.col(found)["lang"] != language.UNDETERMINED) & (F.col(found)["score"] >= MIN_LANGUAGE_SCORE)
    return scored.where(known).drop(found)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that ten or more sources share; every document stays."""
    configure(spark)
    removed = free_name(docs, "n_removed_lines")
    cleaned = boilerplate.remove_shared_lines(docs, 10, removed=removed).drop(removed)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are the same or nearly so, keep the one with the smallest doc_id.

    Rows that repeat a doc_id and its text are one document, and so are equal texts without doc_id.
    """
    configure(spark)
    groups = similar.similarity_groups(docs, 5, 80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    digest = free_name(docs, "text_digest")
    return kept.withColumn(digest, F.sha2("text", 256)).dropDuplicates(["doc_id", digest]).drop(digest)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its ``position`` in an order in which each source has its weight in every stretch.

    Files are not read back in the order in which they were written, so the place stays with the document.
    """
    configure(spark)
    return mixing.mix_sources(docs.drop(POSITION), position=POSITION)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows (doc_id, source, n_tokens, token_ids, position); only texts whose ids decode to them may pass.

    ``position`` is the document's place in the mixture, if it has one: sorted by it, each source has
    its weight in every stretch.
    """
    configure(spark)
    ranks = byte_pairs.read_ranks(byte_pairs.ranks_path())
    place = [name for name in docs.columns if name == POSITION]
    ids = docs.select("doc_id", "source", "text", *place, byte_pairs.encode(spark, F.col("text"), ranks).alias("token_ids"))
    intact = byte_pairs.decode(spark, F.col("token_ids"), ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    checked = F.when(intact, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")))
    return ids.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), checked.alias("token_ids"), *place)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_by_source),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the token ids."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
