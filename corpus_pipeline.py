"""Prepare the documents of a table folder for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which
``run`` stores as Parquet for the next one:

1. documents without a recognised language go;
2. one document of each group of near-duplicates stays;
3. documents that hold text of the ``benchmark`` table go;
4. sources are mixed to their weights, so documents may repeat or go;
5. the mix is cut into shards that all match it (columns ``shard``, ``slot``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import decontaminate, language, mixing, sharding, simhash
from shopflow.llm.queries import SHARDS, held_out
from shopflow.runtime import new_work_dir
from shopflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is missing or has no letter in any language."""
    classify = language.classifier(language.fit(docs.where(~held_out())))
    return docs.where(classify("text")["lang_pred"] != language.UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix(docs, mixing.cycling_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded mix of the folder's ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
