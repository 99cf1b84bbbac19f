"""Mix documents to target weights of domains that they belong to in part.

A classifier fitted on a labelled table gives each document a chance for every
domain. A document's rate is how often it should appear in the mix. The rates
are the nonnegative least-squares fit of the expected tokens of each domain
(rate x tokens x chance, summed over all documents) to the targets, found by
projected gradient steps from rate 1. A step needs only one total for each
domain, which Spark sums over all documents; every document then applies the
same few steps to its own chances.

Defined results: null and empty texts have no tokens; they get the rate of
their chances and don't affect the fit. Repeated rows and null ids get a row
each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazcast.llm import linear_text
from hazcast.session import ensure_checkpoint_dir

DOMAINS = {"good": "quality = 1", "poor": "quality = 0"}
TARGETS = {"good": 0.95, "poor": 0.05}
STEPS = 25
CLOSE_ENOUGH = 1e-3


def chances(weights: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each domain for each text (rows add up to 1), and its words."""
    logit, sizes = linear_text.logits(weights, column)
    chance = 1 / (1 + np.exp(-np.clip(logit, -35, 35)))
    return chance / chance.sum(1, keepdims=True), sizes


def rates_of(chance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rate of each document after the given steps."""
    rates = np.ones(len(chance))
    for step in steps:
        rates = np.maximum(0, rates - chance @ step)
    return rates


def fit_steps(members: DataFrame, targets: np.ndarray, total: float | None = None,
              whole: int | None = None) -> np.ndarray:
    """Steps that fit the rates of members (tokens, chances) to target shares.

    total is the size of the mix in tokens; by default it is the largest that
    no domain limits, so a document of one domain needs no repeats. With whole,
    the number of a domain, it is the size that takes all tokens of that domain,
    however scarce the others are.
    """
    domains = len(targets)
    cells = [F.sum(F.col("tokens") * F.col("chances")[i] * (F.col("chances")[j] if j >= 0 else 1))
             for i in range(domains) for j in range(-1, domains)]
    sums = np.array([x or 0.0 for x in members.agg(*cells).first()], float).reshape(domains, domains + 1)
    natural, spread = sums[:, 0], sums[:, 1:]
    limits = natural / np.maximum(targets, 1e-12) * targets.sum()
    goal = targets / targets.sum() * (total or (limits.min() if whole is None else limits[whole]))
    inverse = np.linalg.pinv(spread)  # makes a step of length 1 right for all domains
    steps: list[np.ndarray] = []
    tokens = natural
    while len(steps) < STEPS and np.abs(tokens - goal).sum() > CLOSE_ENOUGH * max(goal.sum(), 1):
        steps.append(inverse @ (tokens - goal))
        rate = F.lit(1.0)
        for step in steps:
            rate = F.greatest(F.lit(0.0), rate - sum(F.col("chances")[i] * float(x) for i, x in enumerate(step)))
        rated = members.withColumn("rated", rate * F.col("tokens"))
        tokens = np.array(rated.agg(*[F.sum(F.col("rated") * F.col("chances")[i]) for i in range(domains)]).first(), float)
    return np.array(steps).reshape(len(steps), domains)


def fit_mix(docs: DataFrame, labels: DataFrame, domains: dict[str, str], targets: dict[str, float],
            total: float | None = None, whole: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Classifier weights and rate steps for docs.

    domains maps a name to the condition on a row of labels that it stands for;
    total and whole set the size of the mix as in fit_steps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = labels.select("doc_id", *[F.expr(f"CAST({condition} AS INT)").alias(name) for name, condition in domains.items()])
    weights = linear_text.fit(docs, marked, list(domains))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, sizes = chances(shared.value, batch.column(0))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(chance.ravel()), chance.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(sizes), lists.cast(pa.list_(pa.float64()))], ["tokens", "chances"])

    members = docs.select("text").mapInArrow(weigh, "tokens long, chances array<double>").checkpoint()
    return weights, fit_steps(members, np.array([targets[name] for name in domains], float), total, whole)


def with_rates(docs: DataFrame, weights: np.ndarray, steps: np.ndarray, keep: list[str],
               mixed_only: bool = False, whole: int | None = None) -> DataFrame:
    """Columns `keep` with tokens, the domain chances and the rate of each row.

    With mixed_only, the rows of one draw of the mix instead, without further
    columns: a row stays with its rate as the chance (always from 1 up), decided
    by a hash of its text. With whole, the number of a domain, a row to which no
    other domain is likelier stays at any rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, steps))
    draw = F.pmod(F.xxhash64("text", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("__text"), draw.alias("__draw"))
    kept = rows.schema.fields[:len(keep)]
    schema = T.StructType(kept if mixed_only else [
        *kept, T.StructField("tokens", T.LongType()), T.StructField("chances", T.ArrayType(T.DoubleType())),
        T.StructField("rate", T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, steps = shared.value
        for batch in batches:
            chance, sizes = chances(weights, batch.column(len(keep)))
            rates = rates_of(chance, steps)
            own = pa.RecordBatch.from_arrays(batch.columns[:len(keep)], schema.names[:len(keep)])
            if mixed_only:
                drawn = batch.column(len(keep) + 1).to_numpy() < rates
                if whole is not None:
                    drawn |= chance[:, whole] >= chance.max(1)
                yield own.filter(pa.array(drawn))
                continue
            lists = pa.FixedSizeListArray.from_arrays(pa.array(chance.ravel()), chance.shape[1])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sizes), lists.cast(pa.list_(pa.float64())),
                                              pa.array(rates)], schema.names)

    return rows.mapInArrow(rate, schema)


def mix_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, domain chances and rate of every document for the target mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    weights, steps = fit_mix(docs, labels, DOMAINS, TARGETS)
    return with_rates(docs, weights, steps, ["doc_id"])
