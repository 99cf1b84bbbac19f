"""Removes passages that occur more than once, found by suffix order.

A passage of `length` bytes counts as repeated if it starts at two places, in
one text or in two. To bring equal passages together, every window of that size
is named by the least hash among its runs of 50 bytes: equal windows have equal
names, and neighbouring windows mostly share one, so texts fall into pieces of
a few hundred windows. Pieces that are equal as a whole are repeated as a whole.

Where different pieces share a name, their windows are sorted as suffixes. In
this order, the nearest suffix before and the nearest after a window that start
earlier in the corpus are its longest earlier matches (its longest previous
factor). The window is a later copy if one of them matches in full.

If more than `crowd` different pieces share a name, a hash of each of their
windows is counted instead, so that no task has to hold all of them.

Defined results: texts are UTF-8 bytes, null texts have none, and matches never
cross from one text to the next. Texts shorter than `length` stay as they are.
Every row gives one row; repeated rows count as texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.llm.links import new_folder, whole_groups
from hazcast.llm.textbytes import gram_hashes, mixed, range_hashes, text_blocks

LENGTH = 400
GRAM = 50

# Pieces of one name that are sorted together, and bytes of pieces sorted at once.
CROWD = 1000
SORTED_BYTES = 1 << 20


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, 1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(to_right[:len(values) - width + 1], from_left[width - 1:len(values)])


def pieces_of(text: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, name, content hash and `loops` of each piece of a text.

    The text has `length` bytes or more. Only a piece that loops can hold the
    same window twice: the run of bytes that names it leaves a window at its
    start, and the next window still has the same name.
    """
    width = length - gram + 1
    hashes = mixed(gram_hashes(text, gram))
    names = least_in_windows(hashes, width)
    cuts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1], [True])))
    parts = -(-np.diff(cuts) // width)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(cuts[:-1], parts) + within * width
    ends = np.append(starts[1:], len(names))
    leaves = np.append(0, np.cumsum(hashes[:len(names)] == names))
    return (starts, ends - starts, names[starts], range_hashes(text, starts, ends + length - 1),
            leaves[ends - 1] > leaves[starts])


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the `length` bytes from each place on, in byte order; places near the end are padded."""
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k:k + len(data)]
    ranks, known = np.unique(keys, return_inverse=True)[1].astype(np.int64), 8
    while known < length:
        step = min(known, length - known)
        after = np.zeros(len(ranks), np.int64)
        after[:-step] = ranks[step:]
        ranks = np.unique(ranks << 32 | after, return_inverse=True)[1].astype(np.int64)
        known += step
    return ranks


def has_earlier_match(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each suffix matches one of lesser place; all are in suffix order, equal ranks match.

    Follows each suffix to the nearest one of lesser place before it, and after it.
    """
    matched = np.zeros(len(ranks), bool)
    for side in (slice(None), slice(None, None, -1)):
        rank = np.append(ranks[side], -1)
        place = np.append(places[side], np.iinfo(np.int64).min)
        nearest = np.arange(-1, len(ranks))
        while (later := np.flatnonzero(place[nearest] > place)).size:
            nearest[later] = nearest[nearest[later]]
        matched[side] |= (rank[nearest] == rank)[:-1]
    return matched


def _windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of windows of each piece, and the place of each window within its piece."""
    counts = np.diff(offsets) - length + 1
    return counts, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def may_repeat(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which pieces hold a window whose hash occurs again; the others need no sorting."""
    counts, within = _windows(offsets, length)
    starts = np.repeat(offsets[:-1], counts) + within
    hashes = range_hashes(data, starts, starts + length)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(counts), bool)
    found[np.searchsorted(offsets, starts[order[np.concatenate((same, same + 1))]], "right") - 1] = True
    return found


def repeated_windows(data: np.ndarray, offsets: np.ndarray, order: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which windows of the pieces in data are copies; `order` numbers the pieces by their place in the corpus."""
    counts, within = _windows(offsets, length)
    ranks = prefix_ranks(data, length)[np.repeat(offsets[:-1], counts) + within]
    places = np.repeat(order, counts) << 32 | within
    sorted_ = np.argsort(ranks, kind="stable")
    copies = has_earlier_match(ranks[sorted_], places[sorted_])
    if not keep_first:
        copies |= has_earlier_match(ranks[sorted_], -places[sorted_])
    out = np.empty(len(copies), bool)
    out[sorted_] = copies
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _find_pieces(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                long = np.flatnonzero(np.diff(block.offsets) >= length)
                found = [pieces_of(block.data[block.offsets[i]:block.offsets[i + 1]], length, gram) for i in long]
                if found:
                    starts, windows, names, contents, loops = map(np.concatenate, zip(*found))
                    row = np.repeat(long + block.first, [len(f[0]) for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").take(pa.array(row)), pa.array(starts), pa.array(windows),
                         pa.array(names.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(loops)],
                        ["row", "start", "windows", "name", "content", "loops"])

    return docs.select("row", "text").mapInArrow(
        find, "row long, start long, windows long, name long, content long, loops boolean")


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted pieces (row, start, windows, name and whether it is crowded)."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "name", "crowded")).alias("pieces"))
    piece = F.explode("pieces").alias("piece")
    return (docs.select("row", F.col("text").cast("binary").alias("text")).join(lists, "row").select("row", "text", piece)
            .select("row", "piece.start", "piece.name", "piece.crowded",
                    F.substring("text", F.col("piece.start").cast("int") + 1,
                                (F.col("piece.windows") + length - 1).cast("int")).alias("bytes")))


def _sorted_copies(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Runs of copied windows (row, first, last) among pieces whose name few others share."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in whole_groups(batches, "name"):
            names = table.column("name").to_numpy()
            sizes = np.append(0, np.cumsum(pc.binary_length(table.column("bytes")).to_numpy().astype(np.int64)))
            ends = [*(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)]
            first = 0
            for last, after in zip(ends, [*ends[1:], None]):
                if after is None or sizes[after] - sizes[first] > SORTED_BYTES:
                    yield table.slice(first, last - first).combine_chunks()
                    first = last

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            block = next(text_blocks(table.column("bytes").combine_chunks(), 1 << 62))
            table = table.filter(pa.array(may_repeat(block.data, block.offsets, length)))
            if not table.num_rows:
                continue
            block = next(text_blocks(table.column("bytes").combine_chunks(), 1 << 62))
            row, start = (table.column(c).to_numpy() for c in ("row", "start"))
            order = np.empty(len(row), np.int64)
            order[np.lexsort((start, row))] = np.arange(len(row))
            copied = repeated_windows(block.data, block.offsets, order, length, keep_first)
            ends = np.cumsum(np.diff(block.offsets) - length + 1)
            # Runs end with their piece: a window that is no copy stands between two pieces.
            first, last = _runs(np.insert(copied, ends, False))
            piece = np.searchsorted(ends + np.arange(len(ends)), first)
            shift = start[piece] - (np.append(0, ends)[piece] + piece)
            yield pa.RecordBatch.from_arrays([pa.array(row[piece]), pa.array(first + shift), pa.array(last + shift)],
                                             ["row", "first", "last"])

    return (pieces.where("NOT crowded").select("row", "start", "name", "bytes").repartition("name")
            .sortWithinPartitions("name").mapInArrow(find, "row long, first long, last long"))


def _counted_copies(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Copied windows (row, first, last) among pieces whose name many others share."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, name, piece in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "name", "bytes"))):
                data = np.frombuffer(piece, np.uint8)
                begins = np.arange(len(data) - length + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(begins), v)) for v in (row, name)]
                    + [pa.array(begins + start), pa.array(range_hashes(data, begins, begins + length).view(np.int64))],
                    ["row", "name", "first", "content"])

    found = pieces.where("crowded").select("row", "start", "name", "bytes").mapInArrow(
        windows, "row long, name long, first long, content long")
    copied = (found.groupBy("name", "content").agg(F.count("*").alias("places"), F.min(F.struct("row", "first")).alias("origin"))
              .where("places > 1").drop("places"))
    copies = found.join(copied, ["name", "content"])
    if keep_first:
        copies = copies.where(F.struct("row", "first") != F.col("origin"))
    return copies.select("row", "first", (F.col("first") + 1).alias("last"))


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, gram: int = GRAM,
                    crowd: int = CROWD) -> DataFrame:
    """Remove repeated passages of `length` bytes or more; all but the first copy, or all copies.

    Returns doc_id; n_bytes, the size of the text; removed, the byte ranges
    taken out (start, end exclusive); and kept, the bytes that are left.
    """
    if not 8 <= gram <= length:
        raise ValueError(f"gram must be from 8 to length, not {gram}")
    spark = docs.sparkSession

    def stored(table: DataFrame) -> DataFrame:
        folder = new_folder(spark)
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    pieces = stored(_find_pieces(texts, length, gram))
    distinct = stored(pieces.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("row", "start", "windows")).alias("origin")))
    shared = distinct.groupBy("name").agg(F.count("*").alias("count"), F.max("loops").alias("any")).where("count > 1 OR any")
    wanted = distinct.join(shared, "name").select("origin.*", "name", (F.col("count") > crowd).alias("crowded"))
    unlike = stored(_cut_out(texts, wanted, length))
    whole = pieces.join(distinct.where("copies > 1"), ["name", "content"])
    if keep_first:
        whole = whole.where((F.col("row") != F.col("origin.row")) | (F.col("start") != F.col("origin.start")))
    copies = (whole.select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("last"))
              .union(_sorted_copies(unlike, length, keep_first)).union(_counted_copies(unlike, length, keep_first)))
    marks = copies.groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, first, last in zip(*(batch.column(c) for c in ("text", "first", "last"))):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if first.is_valid:
                    np.add.at(depth, first.values.to_numpy(), 1)
                    np.add.at(depth, last.values.to_numpy() + length - 1, -1)
                covered = np.cumsum(depth[:-1]) > 0
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(covered)))])
                kept.append(data[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(marks, "row", "left").select("doc_id", "text", "first", "last").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without any passage of 400 bytes that also starts elsewhere."""
    rest = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_first=False)
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
