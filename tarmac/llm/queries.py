"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, tables_dir).

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), apply an operator with its usual parameters to the whole
table, and return its result in a compact form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import boilerplate, byte_pairs, exact_search, language, mixing, neighbours, pieces, private_data, quality, repeats, similar
from tarmac.llm.vectors import is_valid
from tarmac.session import configure


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, for holding some out when models are fitted."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes in strings of 400 bytes that also start elsewhere, and what is left without them."""
    found = repeats.repeated_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), 400)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("repeats") / 2, F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(repeats.without_spans("text", "repeats"), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    rows = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    rows = rows.where(is_valid(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return neighbours.nearest_neighbours(rows.where("id % 20 = 0"), rows, 20)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mixture where a source weighs the root of its size."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "source"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts and places of personal data."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = private_data.personal_data(documents, private_data.learn_judge(documents))
    counts = [
        F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long").alias("n_" + kind)
        for i, kind in enumerate(private_data.STRICT)
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(private_data.spans_text(F.col("strict")), 256).alias("base_sha256"),
        private_data.spans_text(F.col("spans")).alias("spans"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(documents, 10)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the text they decode to."""
    ranks = byte_pairs.read_ranks(byte_pairs.ranks_path())
    ids = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encode(spark, F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: quality score, learned from three quarters of the labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = quality.some_labels(_table(spark, tables_dir, "labels").where(_fold(4) != 2))
    model = quality.learn_quality(documents.join(labels, "doc_id"))
    return quality.quality_scores(documents, model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: language, learned from four fifths of the documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    tagger = language.learn(documents.where(_fold(5) != 0))
    found = documents.select("doc_id", language.identify(spark, F.col("text"), tagger).alias("found"))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def best_integer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector, in steps of 1/1024."""
    rows = _table(spark, tables_dir, "embeddings").where(is_valid(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector")
    )
    return exact_search.top_scores(rows.where("id % 100 = 0"), rows, 10)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its set of three-word shingles, and its group at nine tenths overlap."""
    return similar.similarity_groups(_table(spark, tables_dir, "documents"), 3, 90)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its ids in a sentencepiece model, and digest of the text they decode to."""
    model = pieces.read_model(pieces.model_path())
    ids = _table(spark, tables_dir, "documents").select("doc_id", pieces.encode(spark, F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pieces.decode(spark, F.col("ids"), model), 256).alias("decoded_sha256"),
    )
