"""Similarity join of texts on word shingles by chosen paths.

Each text is the set of its five-word shingles; two texts are linked when
their sets have a Jaccard similarity of 0.8 or more. Sets are sampled by
32 min-hashes, the tokens of the search. Every run splits all sets on a
sampled token: sets that share it stay together. Buckets that are still large
are split again on further tokens, along two paths, so that a pair at the
threshold is expected to stay together on one of them. Small buckets are
compared by brute force. Runs repeat until a pair of the threshold's
similarity is found with the target recall.

Equal sets are one member of the search. In a large bucket, all sets are
compared with up to four of them first, and those close to one go no further:
what resembles them resembles it too. So a large group of near copies costs a
comparison each, not one for every pair. The runs only gather what may belong
together; the real similarity of all pairs of a gathered group is then taken
from the whole sets, in cells of bounded size.

Defined results: a null text or one without words links with nothing. A text
of fewer than five words has one shingle. Rows with equal sets are copies of
each other; repeated ids and null ids keep a row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm.links import linked_groups, local_labels, pair_cells, stored, whole_groups
from hazcast.llm.textbytes import mixed, row_sums, shingles_of, text_blocks, words_of

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 32
SMALL_BUCKET = 256
CELL_ROWS = 128
# Shares of equal min-hashes: enough to gather two sets for the exact check,
# and enough for one set to stand for the other in a large bucket.
GATHER = 0.5
CLOSE = 0.8

_SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of each row, block by block: first row, values, row offsets."""
    for block in text_blocks(column):
        values, offsets = shingles_of(words_of(block), words)
        for start, end in zip(offsets[:-1], offsets[1:]):
            values[start:end].sort()
        fresh = np.ones(len(values), bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[offsets[:-1][np.diff(offsets) > 0]] = True
        yield block.first, values[fresh], np.concatenate(([0], np.cumsum(fresh)))[offsets]


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            keys = np.zeros(rows, np.uint64)
            sizes = np.zeros(rows, np.int64)
            tokens = np.zeros((rows, TOKENS), np.uint32)
            for first, values, offsets in _sets(batch.column("text"), words):
                last = first + len(offsets) - 1
                sizes[first:last] = np.diff(offsets)
                keys[first:last] = mixed(row_sums(mixed(values + np.uint64(1)), offsets))
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    for k, seed in enumerate(_SEEDS):
                        least = np.minimum.reduceat(values * seed, offsets[:-1][full])
                        tokens[first + full, k] = mixed(least) >> np.uint64(32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(tokens.view(np.int32).ravel()), TOKENS)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "node": pa.array(keys.view(np.int64), mask=sizes == 0),
                "tokens": lists.cast(pa.list_(pa.int32()))})
    return run


def _brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the alike sets of each small bucket to one of them."""
    for table in whole_groups(batches, "path"):
        paths, nodes = table.column("path").to_numpy(), table.column("node").to_numpy()
        tokens = table.column("tokens").chunk(0).flatten().to_numpy().reshape(-1, TOKENS)
        left, right = [], []
        at, step = np.arange(len(paths) - 1), 1
        while len(at):
            at = at[at + step < len(paths)]
            at = at[paths[at] == paths[at + step]]
            alike = at[(tokens[at] == tokens[at + step]).sum(1) >= GATHER * TOKENS]
            left.append(alike)
            right.append(alike + step)
            step += 1
        if left:
            labels = local_labels(len(paths), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(nodes[tied]), "b": pa.array(nodes[labels[tied]])})


def _gather(sets: DataFrame, runs: int) -> DataFrame:
    """Edges a, b between sets that may be similar."""
    def tie(lead: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), F.lit(TOKENS - 1)), lambda i: F.col("tokens")[i] == lead["tokens"][i])
        return F.struct(lead["node"].alias("leader"), F.size(same).alias("same"))

    open_ = sets.select("node", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs))).alias("path"))
    small, near = [], []
    while True:
        # Further splits take three tokens at once, in two ways: of a pair at 0.8, half of the splits keep it.
        ways, tokens = (2, 3) if small else (1, 1)
        picked = [F.col("tokens")[F.pmod(F.xxhash64("path", "way", F.lit(k)), F.lit(TOKENS)).cast("int")] for k in range(tokens)]
        split = (open_.withColumn("way", F.explode(F.sequence(F.lit(1), F.lit(ways))))
                 .select(F.xxhash64("path", "way", *picked).alias("path"), "node"))
        if small:
            split = stored(split)
        order = F.xxhash64("node")
        leaders = [F.min("node"), F.max("node"), F.min_by("node", order), F.max_by("node", order)]
        buckets = stored(split.groupBy("path").agg(F.count("*").alias("n"), F.array(*leaders).alias("leaders"))
                         .where("n > 1"))
        small.append(split.join(buckets.where(F.col("n") <= SMALL_BUCKET).select("path"), "path"))

        crowded = buckets.where(F.col("n") > SMALL_BUCKET)
        leads = stored(crowded.select("path", F.explode(F.array_distinct("leaders")).alias("node")).join(sets, "node")
                       .groupBy("path").agg(F.collect_list(F.struct("node", "tokens")).alias("leads")))
        large = stored(split.join(crowded.select("path"), "path").join(sets, "node").join(leads, "path")
                       .select("path", "node", F.transform("leads", tie).alias("ties"))
                       .select("path", "node", F.exists("ties", lambda t: t["same"] >= CLOSE * TOKENS).alias("closed"),
                               F.filter("ties", lambda t: t["same"] >= GATHER * TOKENS)["leader"].alias("near")))
        near.append(large.select(F.col("node").alias("a"), F.explode("near").alias("b")))
        rest = large.where("NOT closed").select("node", "path")
        if rest.isEmpty():
            break
        open_ = rest.join(sets, "node")
    alike = (reduce(DataFrame.union, small).join(sets, "node").select("path", "node", "tokens")
             .repartition("path").sortWithinPartitions("path").mapInArrow(_brute_force, "a long, b long"))
    return reduce(DataFrame.union, near, alike)


def _compare(words: int, similarity: float):
    """Exact links of a cell: how many rows each set is linked with, and a tie to one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            blocks, across = table.column("block").to_numpy(), table.column("across").to_numpy()
            parts = [(v, np.diff(o)) for _, v, o in _sets(table.column("text").chunk(0), words)]
            values = np.concatenate([v for v, _ in parts])
            offsets = np.concatenate(([0], np.cumsum(np.concatenate([n for _, n in parts]))))
            linked = np.zeros(len(nodes), np.int64)
            left, right = [], []
            cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            for low, high in zip(cuts[:-1], cuts[1:]):
                own = offsets[low:high + 1] - offsets[low]
                names, ids = np.unique(values[offsets[low]:offsets[high]], return_inverse=True)
                sizes, mark = np.diff(own), np.zeros(len(names), np.int32)
                for k in range(high - low - 1):
                    mine = ids[own[k]:own[k + 1]]
                    mark[mine] = 1
                    both = np.add.reduceat(mark[ids[own[k + 1]:]], own[k + 1:-1] - own[k + 1])
                    mark[mine] = 0
                    alike = both >= similarity * (sizes[k] + sizes[k + 1:] - both) - 1e-9
                    if across[low]:
                        alike &= blocks[low + k + 1:high] != blocks[low + k]
                    others = low + k + 1 + np.flatnonzero(alike)
                    linked[low + k] += copies[others].sum()
                    linked[others] += copies[low + k]
                    left.append(np.full(len(others), low + k))
                    right.append(others)
            labels = np.arange(len(nodes))
            if left:
                labels = local_labels(len(nodes), np.concatenate(left), np.concatenate(right))
            found = np.flatnonzero(linked)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(nodes[found]), "b": pa.array(nodes[labels[found]]), "linked": pa.array(linked[found])})
    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of docs (doc_id, text): its group and number of links.

    doc_id, class_id (smallest id among rows of the same shingle set), group_id
    (smallest id reachable over links) and n_links (other rows linked directly).
    """
    sketches = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                      .mapInArrow(_sketch(words), "doc_id long, text_key long, node long, tokens array<int>"))
    first = F.min(F.struct("doc_id", "text_key"))
    classes = stored(sketches.where("node IS NOT NULL").groupBy("node")
                     .agg(F.count("*").alias("copies"), F.min("doc_id").alias("class_id"), first.alias("first"),
                          F.first("tokens").alias("tokens")))
    # Two splits are allowed for; deeper paths branch as often as they lose a pair.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** 2))
    gathered = linked_groups(_gather(classes.select("node", "tokens"), runs))

    members = gathered.join(classes, "node").select(
        "node", "component", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
             .join(members, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
             .select("node", "component", "copies", "text").dropDuplicates(["node"]))
    cells = pair_cells(texts, "component", "node", CELL_ROWS, gathered)
    checked = stored(cells.select("cell", "node", "copies", "block", "across", "text")
                     .repartition("cell").sortWithinPartitions("cell")
                     .mapInArrow(_compare(words, similarity), "a long, b long, linked long"))

    links = checked.groupBy("a").agg(F.sum("linked").alias("linked")).withColumnRenamed("a", "node")
    groups = linked_groups(checked.select("a", "b"))
    named = classes.select("node", "class_id", "copies")
    grouped = stored(groups.join(named, "node").join(links, "node", "left"))
    least = stored(grouped.groupBy("component").agg(F.min("class_id").alias("group_id")))
    linked = grouped.join(least, "component").select("node", "group_id", "linked")
    found = stored(named.join(linked, "node", "left").where("copies > 1 OR linked > 0")
                   .select("node", "class_id", F.coalesce("group_id", "class_id").alias("group_id"),
                           (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    return (sketches.select("doc_id", "node").join(found, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Rows of docs without near duplicates: the smallest id of each group stays.

    Rows without an id stay, as do rows whose text has no words.
    """
    rest = near_duplicates(docs).where("group_id <> doc_id").select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, group and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
