"""Finds the texts that match each query best, by how often they use its terms.

For the terms of the queries, every block of texts gets posting lists: the
texts that hold a term, each with its impact, the term's share of the score
there. Sparse tables answer where a posting list is highest in any stretch of
texts. The sum of these maxima bounds what a text of the stretch can score. The
search takes the stretches of highest bound first, scores the text of the
highest impact in each, and goes on with the parts to its left and right, until
no bound reaches the best texts found.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lower-cased. A term's weight falls with the number of texts
that hold it; a text's length, against the mean, damps repeats of a term.

Defined results: null texts have no terms. A query without a term that occurs
somewhere finds nothing. Equal scores rank by ascending id, null ids last.
Repeated rows of texts rank one after another; repeated rows of queries count
once, and queries that share an id but not their text are ranked each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazcast.llm.links import new_folder
from hazcast.llm.textbytes import Block, row_sums, text_blocks

TOP = 10

# Bytes of queries answered in one pass over the texts, and postings searched at once.
QUERY_BLOCK = 1 << 23
POSTINGS = 1 << 19

# Blocks of postings that one task searches.
TASK_BLOCKS = 4

# A posting's impact and text share one number: the higher bits hold the impact.
TEXT_BITS = 20
_LAST = (1 << TEXT_BITS) - 1

# Stretches of texts that one query follows up at once.
WIDTH = 4

_TERM = np.zeros(256, bool)
_TERM[128:] = True
_TERM[[b for b in range(128) if chr(b).isalnum()]] = True
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def runs_of(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of term and other characters, lower-cased; which are terms; and where each row's runs start."""
    inside = _TERM[block.data]
    begins = np.ones(len(inside) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=begins[1:-1])
    begins[block.offsets] = True
    cuts = np.flatnonzero(begins)
    if not len(inside):
        cuts = np.zeros(1, np.int64)
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(_LOWER[block.data]))
    return runs, inside[cuts[:-1]], np.searchsorted(cuts[:-1], block.offsets)


class Queries(NamedTuple):
    """A block of queries: all their terms in order, and each query's terms with their number of uses."""
    vocabulary: pa.Array
    terms: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray


def read_queries(texts: pa.Array) -> Queries:
    keys, words = [], []
    rows = 0
    for block in text_blocks(texts):
        runs, inside, bounds = runs_of(block)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) + rows
        words.append(runs.filter(pa.array(inside)))
        keys.append(owner[inside])
        rows += len(bounds) - 1
    coded = pa.chunked_array(words, pa.large_string()).combine_chunks().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    both, uses = np.unique(np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64) << 32 | codes, return_counts=True)
    return Queries(coded.dictionary, both & (1 << 32) - 1, uses, np.searchsorted(both, np.arange(rows + 1) << 32))


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id, length (all terms of the text), and the vocabulary's terms in it with their number of uses."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), 1 << 20):
                rows = len(block.offsets) - 1
                runs, inside, bounds = runs_of(block)
                codes = pc.fill_null(pc.index_in(runs, shared.value), -1).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(rows), np.diff(bounds))
                both, uses = np.unique((owner << 32 | codes)[codes >= 0], return_counts=True)
                lists = np.searchsorted(both, np.arange(rows + 1) << 32).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, rows), pa.array(row_sums(inside.astype(np.int64), bounds)),
                     pa.ListArray.from_arrays(lists, pa.array((both & (1 << 32) - 1).astype(np.int32))),
                     pa.ListArray.from_arrays(lists, pa.array(uses))], ["doc_id", "length", "terms", "uses"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, length long, terms array<int>, uses array<long>")


class Postings:
    """Posting lists of one block of texts, with the highest impact of every stretch."""

    def __init__(self, texts: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((places, terms))
        self.texts = texts
        self.keys = terms[order] * (texts + 1) + places[order]
        level = impacts[order] << TEXT_BITS | _LAST - places[order]
        self.tables = [level]
        longest = int(np.bincount(terms).max(initial=0))
        while 1 << len(self.tables) <= longest:
            half = 1 << len(self.tables) - 1
            level = level.copy()
            np.maximum(level[:-half], level[half:], out=level[:-half])
            self.tables.append(level)

    def highest(self, terms: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact of each term among texts first..last-1, and the first text that has it; 0 if none."""
        begin = np.searchsorted(self.keys, terms * (self.texts + 1) + first)
        end = np.searchsorted(self.keys, terms * (self.texts + 1) + last)
        best = np.zeros(len(terms), np.int64)
        size = np.frexp(end - begin)[1] - 1
        for power in range(int(size.max(initial=-1)) + 1):
            own = np.flatnonzero(size == power)
            table = self.tables[power]
            best[own] = np.maximum(table[begin[own]], table[end[own] - (1 << power)])
        return best >> TEXT_BITS, _LAST - (best & _LAST)


def _first_of_each(owner: np.ndarray, keep: int) -> np.ndarray:
    """Which of the rows, sorted by owner, are among the first `keep` of their owner."""
    return np.arange(len(owner)) - np.searchsorted(owner, owner) < keep


def best_texts(postings: Postings, queries: Queries, least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, text and score of the best texts of a block; texts below a query's least score may be left out."""
    found = np.empty((3, 0), np.int64)
    owner = np.flatnonzero(np.diff(queries.offsets))
    first, last = np.zeros(len(owner), np.int64), np.full(len(owner), postings.texts)
    worst = np.full((len(least), 2), (0, postings.texts))

    def over_terms(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the highest weighted impacts in each stretch, and the text with the highest one."""
        counts = queries.offsets[owner + 1] - queries.offsets[owner]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(queries.offsets[owner] - ends + counts, counts)
        impacts, texts = postings.highest(queries.terms[at], np.repeat(first, counts), np.repeat(last, counts))
        impacts *= queries.uses[at]
        peaks = np.maximum.reduceat(impacts, ends - counts)
        at_peak = np.where(impacts == np.repeat(peaks, counts), texts, _LAST)
        return np.add.reduceat(impacts, ends - counts), np.minimum.reduceat(at_peak, ends - counts)

    if not len(owner) or not len(postings.keys):
        return found[0], found[1], found[2]
    bound, peak = over_terms(owner, first, last)
    while True:
        low, place = worst[owner].T
        open_ = (bound > 0) & (bound >= least[owner]) & ((bound > low) | ((bound == low) & (first < place)))
        owner, first, last, bound, peak = (x[open_] for x in (owner, first, last, bound, peak))
        if not len(owner):
            return found[0], found[1], found[2]
        order = np.lexsort((first, -bound, owner))
        owner, first, last, bound, peak = (x[order] for x in (owner, first, last, bound, peak))
        now = _first_of_each(owner, WIDTH)
        score, _ = over_terms(owner[now], peak[now], peak[now] + 1)
        found = np.concatenate((found, (owner[now], peak[now], score)), axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        found = found[:, _first_of_each(found[0], top)]
        full = np.flatnonzero(~_first_of_each(found[0], top - 1))
        worst[found[0, full]] = found[[2, 1]][:, full].T
        parts = (np.tile(owner[now], 2), np.concatenate((first[now], peak[now] + 1)), np.concatenate((peak[now], last[now])))
        parts = [x[parts[1] < parts[2]] for x in parts]
        if len(parts[0]):
            parts += over_terms(*parts)
        else:
            parts += parts[:2]
        owner, first, last, bound, peak = (
            np.concatenate((x[~now], part)) for x, part in zip((owner, first, last, bound, peak), parts))


def _ranked(found: pa.Table, top: int) -> pa.Table:
    """The best rows of each query."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    return found.filter(pa.array(_first_of_each(found.column("query").to_numpy(), top)))


def search_counts(counts: DataFrame, queries: Queries, weights: np.ndarray, texts: int, terms: int, top: int) -> DataFrame:
    """query, doc_id and score of at most `top` rows per query and task, the best ones of the task."""
    shared = counts.sparkSession.sparkContext.broadcast((queries, weights))
    id_type = counts.schema["doc_id"].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                new = len(part.column("terms").flatten())
                if held and (size + new > POSTINGS or sum(map(len, held)) > _LAST - 1000):
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                held.append(part)
                size += new
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = None
        least = np.zeros(len(queries.offsets) - 1, np.int64)
        for table in blocks(batches):
            table = table.sort_by("doc_id").combine_chunks()
            own = pc.list_value_length(table.column("terms")).to_numpy().astype(np.int64)
            term, uses = (pc.list_flatten(table.column(c)).to_numpy().astype(np.int64) for c in ("terms", "uses"))
            damping = 25 + 75 * table.column("length").to_numpy() * texts // terms
            place = np.repeat(np.arange(len(own)), own)
            impacts = weights[term] * (1_000_000_000 * uses // (1000 * uses + 8 * damping[place]))
            query, text, score = best_texts(Postings(len(own), term, place, impacts), queries, least, top)
            found = pa.table({"query": query, "doc_id": table.column("doc_id").take(pa.array(text)), "score": score})
            best = _ranked(found if best is None else pa.concat_tables([best, found]), top)
            query = best.column("query").to_numpy()
            full = np.flatnonzero(~_first_of_each(query, top - 1))
            least[query[full]] = best.column("score").to_numpy()[full]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("doc_id", id_type), T.StructField("score", T.LongType())])
    return counts.mapInArrow(search, schema)


def _query_blocks(queries: DataFrame, block_size: int) -> Iterator[pa.Table]:
    """The distinct queries in tables of about block_size bytes."""
    queries = queries.where("text IS NOT NULL").select("item_id", "text").distinct()
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_size + 1
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            yield rows.combine_chunks()


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block_size: int = QUERY_BLOCK) -> DataFrame:
    """The `top` best texts of docs for each query: item_id, rank (from 1), doc_id and score.

    Queries are rows of item_id and text. The texts are read once for every
    block_size bytes of queries.
    """
    spark = docs.sparkSession
    schema = T.StructType([queries.schema["item_id"], T.StructField("rank", T.IntegerType()),
                           docs.schema["doc_id"], T.StructField("score", T.LongType())])
    answers = spark.createDataFrame([], schema)
    for rows in _query_blocks(queries, block_size):
        block = read_queries(rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string()))
        folder = new_folder(spark)
        count_terms(docs, block.vocabulary).write.parquet(folder)
        counts = spark.read.parquet(folder)
        texts, terms = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not texts:
            return answers
        holders = np.zeros(len(block.vocabulary), np.int64)
        for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = held
        weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * holders + 1))).astype(np.int64)
        # Stored counts are small, so they are dealt to tasks by the work that they make.
        dealt = counts.repartition(int(holders.sum()) // (TASK_BLOCKS * POSTINGS) + 1)
        found = search_counts(dealt, block, weights, texts, terms, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ids = spark.createDataFrame(pa.table({"query": np.arange(rows.num_rows), "item_id": rows.column("item_id")}))
        answers = answers.union(
            found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return answers


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
