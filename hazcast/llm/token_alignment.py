"""Aligns the tokens that two tokenizers make of the same text.

Tokens of both tokenizers are laid out by their bytes and sorted by start. A
running maximum of their ends closes a group wherever the next token starts at
or after it, so each group is a shortest stretch that both tokenizers cut out
whole. Within a group, tokens whose bytes overlap are linked.

Neither tokenizer joins text across a single space between two visible
characters, so a word is encoded and aligned once per worker and then reused.
Tokenizers for which that does not hold encode whole texts.

Defined results: a text that is null or empty has no tokens. Nor has one that
a tokenizer changes (its tokens' bytes differ from a space and the text). Every
row of the input gives one row, repeated rows and null ids included.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazcast.llm.links import new_folder
from hazcast.llm.textbytes import row_sums, text_blocks

FILE_A, FILE_B = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Words that a worker remembers before it starts anew, and bytes of text that it handles at once.
MEMORY_WORDS = 400_000
BLOCK_BYTES = 1 << 20

# Ids of either vocabulary fit into this many bits.
ID_BITS = 20

# Most common links sent to every task; the others are looked up by a join.
COMMON_LINKS = 1 << 20

# Characters that may stand on both sides of a cut: no white space in any alphabet.
_SOLID = np.zeros(256, bool)
_SOLID[33:127] = True
_LEADS = _SOLID.copy()
_LEADS[0xC3:] = True
_LEADS[0xE1:0xE4] = False


def aligned(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray,
            b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group numbers of the A and B tokens, and the A and B places of each link.

    Tokens of one tokenizer must be in order and must not overlap.
    """
    starts = np.concatenate((a_starts, b_starts))
    ends = np.concatenate((a_ends, b_ends))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    counts = np.maximum(np.searchsorted(b_starts, a_ends, "left") - first, 0)
    left = np.repeat(np.arange(len(a_starts)), counts)
    right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return groups[:len(a_starts)], groups[len(a_starts):], left, right


def _byte_alphabet() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Lists(NamedTuple):
    """Values of many words one after another, and where each word's begin."""
    values: np.ndarray
    offsets: np.ndarray

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the words at these places, and how many each has."""
        counts = self.offsets[places + 1] - self.offsets[places]
        shift = np.repeat(self.offsets[places] - (np.cumsum(counts) - counts), counts)
        return self.values[np.arange(len(shift)) + shift], counts


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, table: list[bytes]):
        self.table = table
        self.sizes = np.array([len(t) for t in table], np.int64)

    def join(self, ids: list[int]) -> bytes:
        return b"".join(map(self.table.__getitem__, ids))


class Aligner:
    """Two tokenizers and the words that they have encoded so far."""

    def __init__(self, file_a: bytes, file_b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(file_a.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=file_b)
        alphabet = _byte_alphabet()
        ids = self.a.get_vocab()
        self.a_bytes = TokenBytes([bytes(alphabet[c] for c in piece) for piece in sorted(ids, key=ids.get)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = TokenBytes([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                   for i, p in enumerate(pieces)])
        splits = json.loads(file_a)["pre_tokenizer"]
        self.by_word = (splits["type"] == "ByteLevel" and splits.get("use_regex", True)
                        and not any(re.search("[^▁]▁", p) for p in pieces))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.sizes = np.empty((0, 4), np.int64)
        self.links = Lists(np.empty(0, np.int64), np.zeros(1, np.int64))

    def learn(self, words: list[str]) -> None:
        """Encode and align words, each with its leading space."""
        a = [e.ids for e in self.a.encode_batch(words, add_special_tokens=False)]
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        a_ids, b_ids = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        plain = "".join(words).encode()
        if self.a_bytes.join(a_ids) != plain or self.b_bytes.join(b_ids) != plain:
            for i, word in enumerate(words):
                if not self.a_bytes.join(a[i]) == self.b_bytes.join(b[i]) == word.encode():
                    a[i], b[i] = [], []
            a_ids, b_ids = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a_ids]), np.cumsum(self.b_bytes.sizes[b_ids])
        a_starts, b_starts = a_ends - self.a_bytes.sizes[a_ids], b_ends - self.b_bytes.sizes[b_ids]
        a_groups, b_groups, left, right = aligned(a_starts, a_ends, b_starts, b_ends)
        a_words, b_words = (np.repeat(np.arange(len(words)), counts) for counts in (a_counts, b_counts))
        # A group's tokens are written as A ids, a bar and B ids; groups are parted by semicolons.
        side = np.repeat([0, 1], (len(a_ids), len(b_ids)))
        group = np.concatenate((a_groups, b_groups))
        order = np.lexsort((side, group))
        ids, side, group = np.concatenate((a_ids, b_ids))[order].tolist(), side[order], group[order]
        mark = np.full(len(ids), ",")
        mark[:-1][side[1:] != side[:-1]] = "|"
        mark[:-1][group[1:] != group[:-1]] = ";"
        written = [f"{i}{m}" for i, m in zip(ids, mark.tolist())]
        ends = np.cumsum(a_counts + b_counts).tolist()
        for word, start, end in zip(words, [0, *ends], ends):
            self.known[word] = len(self.texts)
            self.texts.append("".join(written[start:end])[:-1])
        groups = np.bincount(a_words[np.flatnonzero(np.diff(a_groups, prepend=-1))], minlength=len(words))
        links = np.bincount(a_words[left], minlength=len(words))
        self.sizes = np.concatenate((self.sizes, np.stack((a_counts, b_counts, groups, links), 1)))
        pairs = a_ids[left] << ID_BITS | b_ids[right]
        self.links = Lists(np.concatenate((self.links.values, pairs)),
                           np.concatenate((self.links.offsets, self.links.offsets[-1] + np.cumsum(links))))

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Where each word is stored; words not seen before are learned first."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MEMORY_WORDS:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            # The many short lists made here hold no cycles; looking for some would take longer than the work.
            gc.disable()
            try:
                self.learn(new)
            finally:
                gc.enable()
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]


def word_starts(data: np.ndarray, offsets: np.ndarray, by_word: bool) -> np.ndarray:
    """Where the words of all rows begin: each row, and each single space between visible characters."""
    begins = np.zeros(len(data) + 1, bool)
    if by_word and len(data) > 3:
        space = np.flatnonzero(data[2:-1] == 32) + 2
        before, lead = data[space - 1], data[space - 2]
        solid = _SOLID[before] | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
        begins[space[solid & _LEADS[data[space + 1]]]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


@functools.cache
def _aligner(file_a: bytes, file_b: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(file_a, file_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Tokens of each text under a byte-level BPE file (A) and a piece model file (B).

    Returns doc_id; n_a, n_b, n_groups and n_links; groups, the ids of each
    group as text (``a1,a2|b1;a3|b2``); pairs, the distinct linked id pairs as
    A id x 2**20 + B id; and times, how often each occurs.
    """
    spark = docs.sparkSession
    files = []
    for path in (path_a, path_b):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(tuple(files))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for block in text_blocks(batch.column("spaced"), BLOCK_BYTES):
                rows = len(block.offsets) - 1
                starts = word_starts(block.data, block.offsets, aligner.by_word)
                cuts = np.append(starts, len(block.data))
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(block.data))
                places = aligner.places(words)
                bounds = np.searchsorted(starts, block.offsets)
                sizes = aligner.sizes[places]
                whole = row_sums((sizes[:, 0] == 0).astype(np.int64), bounds) == 0
                totals = row_sums(sizes, bounds) * whole[:, None]
                texts = [";".join(map(aligner.texts.__getitem__, places[a:b].tolist())) if ok else ""
                         for a, b, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), whole.tolist())]
                pairs, counts = aligner.links.take(places)
                owner = np.repeat(np.repeat(np.arange(rows), np.diff(bounds)), counts)
                keys, times = np.unique((owner << 2 * ID_BITS | pairs)[whole[owner]], return_counts=True)
                lists = np.searchsorted(keys, np.arange(rows + 1) << 2 * ID_BITS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, rows), *(pa.array(totals[:, i]) for i in range(4)),
                     pa.array(texts), pa.ListArray.from_arrays(lists, pa.array(keys & (1 << 2 * ID_BITS) - 1)),
                     pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    # An empty text has no word to encode, not even its leading space.
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("spaced")
    return docs.select("doc_id", spaced).mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, times array<int>")


def pair_counts(tokens: DataFrame) -> DataFrame:
    """Per linked id pair: in how many rows it occurs, and whether no pair of its A id occurs in more."""
    counts = tokens.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_a))


def with_pair_counts(tokens: DataFrame, counts: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """Add n_best and count_sum to stored rows that have a number of their own in `row`.

    n_best counts links whose pair is a best one of its A id; count_sum adds up
    the counts of all links. Up to `common` pairs, the most frequent ones, are
    sent to every task; a pair left over is in few rows, so a join finds it.
    """
    spark = tokens.sparkSession
    power = F.floor(F.log2("count")).cast("int")
    least, kept = 63, 0
    for row in counts.groupBy(power.alias("power")).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect():
        kept += row.n
        if kept > common:
            break
        least = row.power
    table = counts.where(power >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "count", "best")))

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            lists = batch.column("pairs").offsets.to_numpy().astype(np.int64)
            lists -= lists[0]
            places = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            found = keys[places] == pairs if len(keys) else np.zeros(len(pairs), bool)
            weights = np.zeros((len(pairs), 2), np.int64)
            weights[found, 0] = times[found] * best[places[found]]
            weights[found, 1] = times[found] * numbers[places[found]]
            sums = row_sums(weights, lists)
            rare = np.concatenate(([0], np.cumsum(~found)))[lists].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 pa.ListArray.from_arrays(rare, pa.array(pairs[~found])),
                 pa.ListArray.from_arrays(rare, pa.array(times[~found]))],
                ["row", "n_best", "count_sum", "pairs", "times"])

    folder = new_folder(spark)
    (tokens.select("row", "pairs", "times")
     .mapInArrow(add_common, "row long, n_best long, count_sum long, pairs array<long>, times array<int>")
     .write.parquet(folder))
    sums = spark.read.parquet(folder)
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counts.where(power < least), "pair")
            .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("count")).alias("count_sum")))
    totals = (sums.select("row", "n_best", "count_sum").union(rare).groupBy("row")
              .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return tokens.join(totals, "row")


def align_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual the links are.

    `tokenizers` is the folder of both vocabulary files; the environment
    variable TOKENIZER_DIR names it otherwise.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokens = align_tokens(docs, os.path.join(folder, FILE_A), os.path.join(folder, FILE_B))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = new_folder(spark)
    (tokens.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    counts_path = new_folder(spark)
    pair_counts(stored).write.parquet(counts_path)
    return with_pair_counts(stored, spark.read.parquet(counts_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
