"""From raw documents to training shards.

Each stage takes what the stage before it kept, as a stored table. Stages
return the columns of documents; the last adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm import decontamination, jaccard_join, language_id, mixing, sharding
from hazcast.llm.links import new_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; texts without a letter go.

    The languages are learned from the labelled documents themselves. A
    document without a language label gets the predicted one.
    """
    if docs.where("lang IS NOT NULL AND text <> ''").isEmpty():
        return docs.where(r"text RLIKE '\\p{L}'")
    found = language_id.identify(docs, language_id.fit(docs), docs.columns)
    predicted = found.columns[len(docs.columns)]
    kept = found.where(found[predicted] != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents of good quality, and as many of poor quality as the target weights allow."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = list(mixing.DOMAINS).index("good")
    weights, steps = mixing.fit_mix(docs, labels, mixing.DOMAINS, mixing.TARGETS, whole=good)
    return mixing.with_rates(docs, weights, steps, docs.columns, mixed_only=True, whole=good)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the name and the bytes of their shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; stage results are kept in the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark)
    for place, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
