"""Near duplicates among embeddings by Euclidean p-stable hashing.

Vectors are scaled to length 1, where a cosine is a distance. A table's key is
a vector's places on several random lines, each cut into cells of width 2, so
near vectors often share a key. The number of lines grows with the logarithm of
the rows, which keeps unrelated vectors apart, and the number of tables follows
from the target recall for a pair at the threshold.

Equal vectors are one member of the search. In a large bucket all vectors are
compared with one of them first, and those within the link distance go no
further: what links with them lies within twice that distance of it. The
buckets only gather what may belong together; the exact cosines of all pairs of
a gathered group are then taken in cells of bounded size.

Defined results: a vector that is null, empty, zero, or holds a null or a value
that isn't finite links with nothing. Vectors of different lengths aren't
compared. A row without an id has no component id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm.links import connected_components, local_labels, new_folder, pair_cells, stored, whole_groups
from hazcast.session import ensure_checkpoint_dir

COSINE = 0.95
RECALL = 0.98
WIDTH = 2.0
SMALL_BUCKET = 256
CELL_ROWS = 128


def collision_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that two points at a distance share a cell of one random line."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def table_sizes(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Lines a key and number of tables: about one chance meeting for four rows."""
    lines = math.ceil(math.log(4 * max(rows, 2)) / -math.log(collision_chance(math.sqrt(2))))
    near = collision_chance(math.sqrt(2 - 2 * cosine)) ** lines
    return lines, math.ceil(math.log(1 - recall) / math.log(1 - near))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1; null where a vector can't be compared."""
    for batch in batches:
        column = batch.column("embedding")
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        full = np.flatnonzero(sizes)
        length = np.zeros(len(sizes))
        if len(full):
            # The largest part is taken out first, so squares neither overflow nor vanish.
            length[full] = np.maximum.reduceat(np.abs(values), offsets[full])
            usable = np.isfinite(length) & (length > 0)
            values = values / np.repeat(np.where(usable, length, 1), sizes)
            length[full] = np.sqrt(np.add.reduceat(values * values, offsets[full]))
            length[~usable] = 0
            values /= np.repeat(np.where(usable, length, 1), sizes)
        vectors = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=pa.array(length == 0))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vectors], ["vec_id", "vector"])


def _hash(lines: int, tables: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(size)
        ways, shifts = draw.standard_normal((size, lines * tables)), draw.uniform(0, WIDTH, lines * tables)
        factors = draw.integers(1, 1 << 62, lines) * 2 + 1
        for batch in batches:
            cells = np.floor((_matrix(batch.column("vector"), batch.num_rows) @ ways + shifts) / WIDTH).astype(np.int64)
            keys = (cells.reshape(-1, tables, lines) * factors).sum(2) * 31 + np.arange(tables)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(np.repeat(batch.column("node").to_numpy(), tables)), "path": pa.array(keys.ravel())})
    return run


def _brute_force(cosine: float):
    """Tie near vectors of each small bucket to one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "path"):
            paths, nodes = table.column("path").to_numpy(), table.column("node").to_numpy()
            vectors = _matrix(table.column("vector").chunk(0), len(nodes))
            left, right = [], []
            at, step = np.arange(len(paths) - 1), 1
            while len(at):
                at = at[at + step < len(paths)]
                at = at[paths[at] == paths[at + step]]
                near = at[np.einsum("ij,ij->i", vectors[at], vectors[at + step]) >= cosine - 1e-9]
                left.append(near)
                right.append(near + step)
                step += 1
            if left:
                labels = local_labels(len(paths), np.concatenate(left), np.concatenate(right))
                tied = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_pydict({"a": pa.array(nodes[tied]), "b": pa.array(nodes[labels[tied]])})
    return run


def _gather(vectors: DataFrame, size: int, rows: int, cosine: float, recall: float, edges: str) -> None:
    """Write edges a, b between vectors that may be linked to the folder edges."""
    lines, tables = table_sizes(rows, cosine, recall)
    open_ = vectors.select("node", "vector").mapInArrow(_hash(lines, tables, size), "node long, path long").checkpoint()
    rounds = 0
    reach = math.cos(2 * math.acos(cosine))
    while not rounds or not open_.isEmpty():
        buckets = stored(open_.groupBy("path").agg(F.count("*").alias("n"), F.min("node").alias("leader")).where("n > 1"))
        met = stored(open_.join(buckets, "path").join(vectors, "node"))
        small = (met.where(F.col("n") <= SMALL_BUCKET).select("path", "node", "vector")
                 .repartition("path").sortWithinPartitions("path").mapInArrow(_brute_force(cosine), "a long, b long"))
        leaders = (buckets.where(F.col("n") > SMALL_BUCKET).select("path", F.col("leader").alias("node"))
                   .join(vectors, "node").select("path", F.col("vector").alias("lead")))
        dot = F.aggregate(F.zip_with("vector", "lead", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        large = stored(met.where(F.col("n") > SMALL_BUCKET).join(leaders, "path").where("node <> leader")
                       .select("path", "node", "leader", dot.alias("near")))
        near = large.where(F.col("near") >= reach - 1e-9).select("node", "leader")
        small.union(near).distinct().write.mode("append").parquet(edges)
        open_ = large.where(F.col("near") < cosine).select("node", "path")
        rounds += 1


def _compare(cosine: float):
    """Exact links of each cell: how many rows each vector is linked with, and a tie to one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells, nodes = table.column("cell").to_numpy(), table.column("node").to_numpy()
            copies, blocks = table.column("copies").to_numpy(), table.column("block").to_numpy()
            across = table.column("across").to_numpy()
            vectors = _matrix(table.column("vector").chunk(0), len(nodes))
            cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            for low, high in zip(cuts[:-1], cuts[1:]):
                near = vectors[low:high] @ vectors[low:high].T >= cosine
                np.fill_diagonal(near, False)
                if across[low]:
                    near &= blocks[low:high, None] != blocks[None, low:high]
                linked = near @ copies[low:high]
                found = np.flatnonzero(linked)
                labels = local_labels(high - low, *np.nonzero(np.triu(near)))
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array(nodes[low + found]), "b": pa.array(nodes[low + labels[found]]),
                    "linked": pa.array(linked[found])})
    return run


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of embeddings (vec_id, embedding)."""
    ensure_checkpoint_dir(embeddings.sparkSession)
    identifier = embeddings.schema["vec_id"].dataType.simpleString()
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
            .mapInArrow(_scale, f"vec_id {identifier}, vector array<double>")
            .select("vec_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node"), "vector"))
    classes = (rows.where("node IS NOT NULL").groupBy("node")
               .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector")).checkpoint())
    spark, edges = embeddings.sparkSession, new_folder(embeddings.sparkSession)
    spark.createDataFrame([], "a long, b long").write.parquet(edges)
    for size, count in classes.groupBy(F.size("vector")).count().collect():
        own = classes.where(F.size("vector") == size).select("node", "vector")
        _gather(own, size, count, cosine, recall, edges)
    members = connected_components(spark.read.schema("a long, b long").parquet(edges)).join(classes, "node").select("node", "component", "copies", "vector")
    checked = (pair_cells(members, "component", "node", CELL_ROWS)
               .select("cell", "node", "copies", "block", "across", "vector")
               .repartition("cell").sortWithinPartitions("cell")
               .mapInArrow(_compare(cosine), "a long, b long, linked long").checkpoint())
    links = checked.groupBy("a").agg(F.sum("linked").alias("linked")).withColumnRenamed("a", "node")
    grouped = (connected_components(checked.select("a", "b")).join(links, "node")
               .join(classes.select("node", "least"), "node").checkpoint())
    least = grouped.groupBy("component").agg(F.min("least").alias("first")).checkpoint()
    found = (classes.select("node", "copies", "least").join(
        grouped.join(least, "component").select("node", "first", "linked"), "node", "left")
        .where("copies > 1 OR linked > 0")
        .select("node", F.coalesce("first", "least").alias("first"),
                (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links")).checkpoint())
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("first", "vec_id"))
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
