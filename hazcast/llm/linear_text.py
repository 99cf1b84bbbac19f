"""Hashed word n-gram logistic regression with follow-the-regularised-leader updates.

A text's words and symbol runs (``***``, ``|``, ``!!``) are hashed as they are
written, alone and with the next one; a word that follows itself counts as a
repeat, whatever the word. A score is the sparse dot product of these counts
with the weights, damped for long texts. Each shard of the sample trains
a learner of its own; a weight is their mean, by how much gradient each saw.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazcast.llm.textbytes import mixed, row_sums, text_blocks, words_of

BITS = 18
SAMPLE_ROWS = 20_000
SHARDS = 8
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.3, 0.1
DAMPING = 0.25  # a text's counts are divided by their number to this power
_END = np.uint64(0x5851F42D4C957F2D)
_REPEAT = np.uint64(0x14057B7EF767814F)


def features(block) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word, and where each row's words start."""
    words = words_of(block, symbols=True, lower=False)
    hashes, offsets = words.hashes, words.offsets
    after = np.empty_like(hashes)
    after[:-1] = hashes[1:]
    after[(offsets[1:] - 1)[np.diff(offsets) > 0]] = _END
    pairs = np.where(after == hashes, _REPEAT, mixed(hashes * np.uint64(3) + after))
    shift = np.uint64(64 - BITS)
    return np.stack((hashes >> shift, pairs >> shift), axis=1).astype(np.int32), offsets


def logits(weights: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Score of each row for each target, and its number of words.

    weights has a row for each bucket and a last one for the constant.
    """
    out = np.tile(weights[-1].astype(np.float64), (len(column), 1))
    sizes = np.zeros(len(column), np.int64)
    for block in text_blocks(column):
        buckets, offsets = features(block)
        counts = np.diff(offsets)
        sizes[block.first:block.last] = counts
        scale = np.maximum(2 * counts, 1).astype(np.float64) ** DAMPING
        for k in range(weights.shape[1]):
            own = weights[:, k]
            dots = row_sums(own.take(buckets[:, 0]) + own.take(buckets[:, 1]), offsets)
            out[block.first:block.last, k] += dots / scale
    return out, sizes


def _learn(table: pa.Table) -> pa.Table:
    """Weights of one shard: bucket, target, weight and squared gradient.

    The rows are put in order first, as the updates depend on it.
    """
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    rows, answers = [], []
    targets = np.array(table.column("targets").to_pylist(), np.float64)
    for block in text_blocks(table.column("text").chunk(0)):
        buckets, offsets = features(block)
        for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            names, counts = np.unique(buckets[low:high], return_counts=True)
            rows.append((np.append(names, 1 << BITS), np.append(counts / max(1, 2 * (high - low)) ** DAMPING, 1.0)[:, None]))
            answers.append(targets[block.first + k])
    sums = np.zeros(((1 << BITS) + 1, targets.shape[1]))
    squares = np.zeros_like(sums)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            z, n = sums[at], squares[at]
            w = weights(z, n)
            chance = 1 / (1 + np.exp(-np.clip((w * values).sum(0), -35, 35)))
            gradient = (chance - answers[k]) * values
            grown = n + gradient ** 2
            sums[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / RATE * w
            squares[at] = grown
    bucket, target = np.nonzero(squares)
    return pa.table({"bucket": bucket, "target": target, "weight": weights(sums, squares)[bucket, target],
                     "mass": squares[bucket, target]})


def fit(docs: DataFrame, labels: DataFrame, targets: list[str], sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of one learner for each 0/1 column of labels named in targets.

    About sample_rows labelled documents at most are read, chosen by a hash of
    doc_id; rows without an id or with a null label are left out.
    """
    known = labels.select("doc_id", F.array(*[F.col(t).cast("double") for t in targets]).alias("targets")).where(
        " AND ".join(["doc_id IS NOT NULL", *[f"{t} IS NOT NULL" for t in targets]]))
    share = min(1.0, sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    # The sample's size is bounded above, so its ids can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "doc_id", "text", "targets", F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"))
    learned = texts.groupBy("shard").applyInArrow(_learn, "bucket long, target long, weight double, mass double")
    means = learned.groupBy("bucket", "target").agg(
        (F.sum(F.col("weight") * F.col("mass")) / F.sum("mass")).alias("weight")).where("weight <> 0").toArrow()
    weights = np.zeros(((1 << BITS) + 1, len(targets)), np.float32)
    weights[means.column("bucket").to_numpy(), means.column("target").to_numpy()] = means.column("weight").to_numpy()
    return weights
