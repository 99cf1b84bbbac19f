"""Text quality scores from a hashed word n-gram classifier.

Defined results: null and empty texts are scored by the classifier's constant
alone. Every row of the input is scored, repeated rows and null ids included.
Without labels all weights are 0 and every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm import linear_text

GOOD = 0.7


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the chance that the text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit, _ = linear_text.logits(shared.value, batch.column("text"))
            chance = 1 / (1 + np.exp(-np.clip(logit[:, 0], -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels.

    The quarter whose id has checksum remainder 2 is held out of the training.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    weights = linear_text.fit(docs, labels.where(~held_out), ["quality"])
    return score_texts(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
