"""Groups of linked rows: connected components and bounded all-pairs cells."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for a table that is written in parts, beside the checkpoints."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/parts-{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """The table, computed once and read back from a folder of its own.

    Its size is then known. A checkpoint keeps the estimate of its plan, and
    estimates of joins multiply: repeated in a loop, they soon have millions of
    digits and fill the driver.
    """
    folder = new_folder(table.sparkSession)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _mirrored(node: str) -> Column:
    """The id with its bits reversed: its own inverse, and out of id order."""
    return F.conv(F.reverse(F.lpad(F.bin(node), 64, "0")), 2, -10).cast("long")


def linked_groups(edges: DataFrame) -> DataFrame:
    """Rows of node and component (a number of its own) from edges of a and b.

    Every pass hooks each node to its smallest neighbour, follows that hook
    once more and joins the nodes that meet, so the graph shrinks by a constant
    factor a pass. Ids are compared with their bits reversed, as chains of
    neighbouring ids would shrink slowly otherwise. Each pass is stored.
    """
    links = stored(edges.select(_mirrored("a").alias("a"), _mirrored("b").alias("b")).where("a <> b").distinct())
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooks = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")))
        roots = stored(hooks.join(hooks.toDF("at", "to"), F.col("root") == F.col("at"))
                       .select("a", F.col("to").alias("root")))
        if labels is None:
            labels = roots.toDF("node", "label")
        else:
            labels = stored(labels.join(roots, F.col("label") == F.col("a"), "left")
                            .select("node", F.coalesce("root", "label").alias("label")))
        links = stored(links.join(roots.toDF("a", "x"), "a").join(roots.toDF("b", "y"), "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels.select(_mirrored("node").alias("node"), F.col("label").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of node and component (its smallest node) from edges of a and b."""
    groups = linked_groups(edges).withColumnRenamed("component", "label")
    least = stored(groups.groupBy("label").agg(F.min("node").alias("component")))
    return groups.join(least, "label").select("node", "component")


def pair_cells(members: DataFrame, group: str, key: str, size: int, counted: DataFrame | None = None) -> DataFrame:
    """Deal the members of each group to cells in which every pair meets once.

    A group of up to `size` members is one cell. A larger one is cut into
    blocks, and each pair of blocks is a cell of about 2 x size members. Adds
    the columns cell (long), block and across: where across is true, only pairs
    of different blocks belong to the cell. Groups are measured on `counted`, if
    given: the same members without their large columns.
    """
    blocks = stored((members if counted is None else counted).groupBy(group).count().where(F.col("count") > size)
                    .select(group, F.ceil(F.col("count") / size).cast("int").alias("blocks")))
    block = F.coalesce(F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.col("blocks")).cast("int"), F.lit(0))
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0))))
    return (members.join(blocks, group, "left").withColumn("block", block).withColumn("other", other)
            .withColumn("across", F.col("block") != F.col("other"))
            .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("blocks", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by a key so that no group is cut between two."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut)
    if held is not None:
        yield held.combine_chunks()


def local_labels(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row index that each of `rows` rows reaches over the links."""
    labels = np.arange(rows)
    while len(left):
        # Whole trees are tied together: every label here is the root of its tree.
        np.minimum.at(labels, np.maximum(labels[left], labels[right]), np.minimum(labels[left], labels[right]))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        open_ = labels[left] != labels[right]
        left, right = left[open_], right[open_]
    return labels
