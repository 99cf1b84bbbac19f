"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. All rows start in
one shard; only a shard above the byte limit is split on its next bit, until
every shard fits. So a split moves no row of any other shard.

The first 40 bits are a hash of the key. If rows that share one key exceed the
limit together, the other 22 bits are a hash of the row's place in the input,
so that these rows can be split too. The rows are then stored with their places
first, as a later read may deal them out differently.

Defined results: null texts have 0 bytes, null keys count as one key. A single
row above the limit has a shard of its own. An empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm.links import new_folder
from hazcast.session import ensure_checkpoint_dir

SHARD_BYTES = 8 << 20
_KEY_BITS, _STRIDE, _BITS = 40, 8, 62
# A directory row takes under 100 bytes, so this many can go to every task.
_BROADCAST_ROWS = 100_000


def _hash(key: str) -> Column:
    """62 bits: 40 of the key, then zeros for the row's place."""
    own = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("shard")), 64 - _KEY_BITS)
    return F.shiftleft(own, _BITS - _KEY_BITS)


def _place() -> Column:
    """22 bits of the row's place in the table. Places may differ when the table is read again."""
    return F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (_BITS - _KEY_BITS))


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """Shards (shard, depth, low, high, bytes) of rows (hash, bytes).

    A shard holds the hashes from low to high, which share their first depth
    bits. Sizes are summed eight bits at a time, for open shards only.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    total = rows.agg(F.sum("bytes").alias("bytes")).where("bytes IS NOT NULL").select(
        F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), "bytes").checkpoint()
    shards, open_, depth = total.where(F.col("bytes") <= limit), total.where(F.col("bytes") > limit), 0
    while depth < _BITS and not open_.isEmpty():
        deeper = min(depth + _STRIDE, _BITS)
        prefix = F.shiftright("hash", _BITS - depth) if depth else F.lit(0).cast("long")
        cells = (rows.withColumn("prefix", prefix).join(open_.select("prefix"), "prefix", "left_semi")
                 .groupBy(F.shiftright("hash", _BITS - deeper).alias("cell")).agg(F.sum("bytes").alias("bytes")))
        levels = F.explode(F.sequence(F.lit(depth + 1), F.lit(deeper)))
        nodes = (cells.withColumn("depth", levels)
                 .withColumn("prefix", F.expr(f"shiftright(cell, {deeper} - depth)"))
                 .groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes")).checkpoint())
        full = nodes.where(F.col("bytes") > limit)
        parents = full.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent")).union(
            open_.select(F.col("depth") + 1, "prefix"))
        fitting = (nodes.where(F.col("bytes") <= limit).withColumn("parent", F.shiftright("prefix", 1))
                   .join(parents, ["depth", "parent"], "left_semi").select("depth", "prefix", "bytes"))
        shards = shards.union(fitting)
        open_ = full.where(F.col("depth") == deeper).select("depth", "prefix", "bytes")
        depth = deeper
    shards = shards.union(open_)  # hashes equal to the last bit
    low = F.expr(f"shiftleft(prefix, {_BITS} - depth)")
    name = F.concat(F.lit("shard-"), F.when(F.col("depth") == 0, "").otherwise(
        F.expr("lpad(bin(prefix), depth, '0')")))
    return shards.select(name.alias("shard"), "depth", low.alias("low"),
                         (low + F.expr(f"shiftleft(1L, {_BITS} - depth)") - 1).alias("high"), "bytes").checkpoint()


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the columns shard and shard_bytes; names that docs has already get an underscore."""
    taken = set(docs.columns)
    hashed, shard, size = (next(n for k in range(9) if (n := name + "_" * k) not in taken)
                           for name in ("hash", "shard", "shard_bytes"))

    def sizes(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(hashed).alias("hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))

    rows = docs.withColumn(hashed, _hash(key))
    shards = directory(sizes(rows), limit)
    full = shards.where((F.col("depth") == _BITS) & (F.col("bytes") > limit)).select(F.col("low").alias("hash"))
    if not full.isEmpty() and not sizes(rows).join(full, "hash").groupBy("hash").count().where("count > 1").isEmpty():
        # Rows of one key must part. Their places are stored, so that no row changes its place later.
        stored = new_folder(docs.sparkSession)
        rows.withColumn(hashed, F.col(hashed).bitwiseOR(_place())).write.parquet(stored)
        rows = docs.sparkSession.read.parquet(stored)
        shards = directory(sizes(rows), limit)
    found = shards.agg(F.min("depth"), F.count("*")).first()
    top = _BITS - (found[0] or 0)
    shards = shards.select(F.expr(f"shiftright(low, {top})").alias("__top"), "low", "high",
                           F.col("shard").alias("__shard"), F.col("bytes").alias("__bytes"))
    if found[1] <= _BROADCAST_ROWS:
        shards = F.broadcast(shards)
    at = F.col(hashed)
    near = (F.shiftright(at, top) == F.col("__top")) & at.between(F.col("low"), F.col("high"))
    return rows.join(shards, near).select(*[rows[f"`{c}`"] for c in docs.columns],
                                          F.col("__shard").alias(shard), F.col("__bytes").alias(size))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and the bytes of that shard."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assign_shards(docs).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_bytes")
