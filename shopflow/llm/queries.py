"""The operators applied to the tables of a folder, as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    credentials,
    decontaminate,
    language,
    licenses,
    mixing,
    pii,
    quality,
    sharding,
    simhash,
    topk,
)
from shopflow.llm.spans import count_kind, render
from shopflow.sources.tables import read_table

SHARDS = 8
NEAREST = 5


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors, by inner product, of every vector whose id is divisible by 50."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", NEAREST)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word shingles and at most 2 differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 3, 2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with sources weighing 1, 2, 3 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_copies(docs, mixing.cycling_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold equally many rows and the same source mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected.

    Rated documents are toxic (0), of low quality (1) or good (2); documents
    that are more likely good than not are selected.
    """
    docs = read_table(spark, tables_dir, "documents")
    ratings = read_table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade")
    )
    return quality.grade(docs, quality.fit(docs, ratings, 3)).withColumn("selected", F.col("top_probability") >= 0.5)


def held_out() -> Column:
    """A fifth of all documents, by id, on which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or grants.

    ``score`` is the share of the document's words that the longest match covers.
    """
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p["named"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    longest = F.array_max(F.transform("places", lambda p: p["end_word"] - p["first_word"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first_word"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(longest / F.nullif("n_words", F.lit(0)), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold text of a benchmark item, one row for each pair."""
    return decontaminate.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = pii.find_pii(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(render(F.col("base")), 256).alias("base_sha256"),
        render(F.col("spans")).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document; each document is a repository, each source an owner."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(render(F.col("base")), 256).alias("base_sha256"),
        render(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )
