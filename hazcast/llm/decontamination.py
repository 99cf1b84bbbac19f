"""Benchmark decontamination by the q-gram lemma.

Texts and benchmark items are compared as lower-case words with one space
between them, so case, punctuation and line breaks don't hide a passage. An
item of n characters may differ by k edits, about one in ten characters. By the
q-gram lemma a passage with k edits still shares n + 1 - q - k * q runs of q
characters with the item, and all of them lie on k + 1 neighbouring diagonals
(position in the text minus position in the item). So shared runs are counted
in overlapping bands of diagonals, bands below the bound are dropped, and the
rest are verified by an alignment that stays within the band.

An item longer than a segment (150 characters) is also searched in segments that
overlap by half, each with an edit budget of its own. So a text that quotes 225
characters of an item in a row holds one of its segments, and so does one that
breaks off after the item's first segment.

The benchmark is read in blocks of a bounded size, and every block is held
against all texts.

Defined results: null and empty texts match nothing. Items shorter than q
characters are not searched. An item that occurs several times in a text is
reported once, with its closest occurrence; if only segments of it occur, with
the edits and place of the closest one. Repeated rows and null ids are
handled row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazcast.llm.textbytes import WORD, Block, byte_kinds, gram_hashes, lowered, text_blocks

GRAM = 10
EDITS_PER_CHARACTER = 0.1
LEAST_SHARED = 8
SEGMENT = 150
BENCHMARK_BLOCK = 1_000_000
_BITS = 20
_TOGETHER = 2000  # regions aligned at once
_STEP = 1 << 12  # one edit, in values that also hold the diagonal an alignment began on
_FAR = np.int32(1 << 29)


class PassageIndex(NamedTuple):
    """Runs of q characters of the items and their segments, and where they occur.

    source is the number of the whole item for each of its segments and for itself.
    """
    ids: np.ndarray
    source: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    shared: np.ndarray
    filter: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _plain(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row with a space after each: bytes, row offsets, places in the block."""
    word = byte_kinds(block.data) == WORD
    data = np.where(word, lowered(block.data), np.uint8(32))
    kept = word.copy()
    kept[1:] |= word[:-1]
    places = np.flatnonzero(kept)
    return data[places], np.searchsorted(places, block.offsets), places


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _BITS)).view(np.int64)


def _segments(piece: bytes) -> list[bytes]:
    """Overlapping segments of an item, the last one at its end; none of a short item."""
    if len(piece) <= SEGMENT:
        return []
    starts = [*range(0, len(piece) - SEGMENT, SEGMENT // 2), len(piece) - SEGMENT]
    return [piece[a:a + SEGMENT].strip() for a in starts]


def index_passages(ids: list, texts: list[str]) -> PassageIndex:
    """Index benchmark items; the edit budget of an item follows from its length."""
    column = pa.array(texts, pa.string())
    pieces = []
    for block in text_blocks(column):
        data, offsets, _ = _plain(block)
        pieces += [bytes(data[a:b]).strip() for a, b in zip(offsets[:-1], offsets[1:])]
    long, parts, source = [], [], []
    for k, piece in enumerate(pieces):
        if len(piece) >= GRAM:
            own = [piece, *_segments(piece)]
            source += [len(parts)] * len(own)
            long += [k] * len(own)
            parts += own
    sizes = np.array([len(part) for part in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    room = (sizes + 1 - GRAM - LEAST_SHARED) // GRAM
    edits = np.clip(np.minimum((sizes * EDITS_PER_CHARACTER).astype(np.int64), room), 0, _STEP // 4)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    item = np.repeat(np.arange(len(long)), sizes)
    inside = place + GRAM <= sizes[item] if len(long) else np.zeros(0, bool)
    inside[len(data) + 1 - GRAM:] = False
    grams = gram_hashes(data, GRAM)[inside[:len(data) + 1 - GRAM]]
    order = np.argsort(grams, kind="stable")
    names, first = np.unique(grams[order], return_index=True)
    known = np.zeros(1 << _BITS, bool)
    known[_slot(names)] = True
    return PassageIndex(np.array([ids[k] for k in long], object), np.array(source, np.int64), data, offsets, edits,
                        sizes + 1 - GRAM - edits * GRAM, known, names, np.append(first, len(grams)),
                        item[inside][order], place[inside][order])


def _regions(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, item and first diagonal of each band with enough shared runs."""
    grams = gram_hashes(data, GRAM)
    at = np.flatnonzero(index.filter.take(_slot(grams)))
    found = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    same = index.grams[found] == grams[at]
    at, found = at[same], found[same]
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + GRAM <= offsets[row + 1]
    at, found, row = at[inside], found[inside], row[inside]
    times = index.first[found + 1] - index.first[found]
    entry = np.repeat(index.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item = index.item[entry]
    # Rows are set apart by more than an item's length, so none share a band.
    apart = 2 * int(np.diff(index.offsets).max()) + 4 * int(index.edits.max()) + 4
    step = index.edits[item] + 1
    band = (np.repeat(at + (row + 1) * apart, times) - index.place[entry]) // step
    keys, counts = np.unique(np.concatenate((item << 44 | band, item << 44 | (band - 1))), return_counts=True)
    keys = keys[counts >= index.shared[keys >> 44]]
    item, start = keys >> 44, (keys & ((1 << 44) - 1)) * (index.edits[keys >> 44] + 1)
    last = start + 2 * index.edits[item] + 1  # the band's last diagonal lies in the row or just before it
    row = np.searchsorted(offsets[:-1] + np.arange(1, len(offsets)) * apart - apart // 2, last, "right") - 1
    return row, item, start - (row + 1) * apart


def _windows(index: PassageIndex, block: Block) -> tuple[np.ndarray, ...] | None:
    """Row and item of each region, its bytes (0 outside the text) and their character numbers."""
    data, offsets, places = _plain(block)
    if len(data) < GRAM:
        return None
    row, item, start = _regions(index, data, offsets)
    if not len(row):
        return None
    length = (np.diff(index.offsets)[item] + 2 * (index.edits[item] + 1)).max()
    at = start[:, None] + np.arange(length)
    inside = (at >= offsets[row][:, None]) & (at < offsets[row + 1][:, None])
    numbers = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    number = numbers[places.take(at, mode="clip") + 1] - numbers[block.offsets[row]][:, None]
    return block.first + row, item, np.where(inside, data.take(at, mode="clip"), 0), number.astype(np.int32)


def _align(index: PassageIndex, item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between each item and its window, and where the match begins and ends.

    A value holds the edits so far and the diagonal that the match began on.
    """
    sizes, budget = np.diff(index.offsets)[item], index.edits[item]
    edits, begin, end = np.full(len(item), _FAR), np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    lanes = np.arange(2 * (budget.max() + 1), dtype=np.int32)
    width = len(lanes)
    steps = lanes * np.int32(_STEP)
    own = np.arange(len(item))
    banned = lanes >= 2 * (budget[:, None] + 1)
    best = np.where(banned, _FAR, lanes)
    for k in range(sizes.max() + 1):
        done = sizes[own] == k
        if done.any():
            lane = best[done].argmin(1)
            value = best[done, lane]
            edits[own[done]], begin[own[done]], end[own[done]] = value // _STEP, value % _STEP, lane + k
        if done.any() or k % 16 == 0:  # go on with regions that can still meet their budget
            kept = ~done & (best.min(1) < (budget[own] + 1) * _STEP)
            own, best, banned, windows = own[kept], best[kept], banned[kept], windows[kept]
            if not len(own):
                break
        letters = windows[:, k:k + width]
        outside = banned | (letters == 0)
        values = best + (letters != index.texts[index.offsets[item[own]] + k][:, None]) * np.int32(_STEP)
        values[outside] = _FAR
        values[:, :-1] = np.minimum(values[:, :-1], best[:, 1:] + np.int32(_STEP))
        values = np.minimum.accumulate(values - steps, axis=1) + steps
        values[outside] = _FAR
        best = np.minimum(values, _FAR)
    return edits, begin, end


def find_in_texts(index: PassageIndex, column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, item, edits, first and last character of each passage in a column of texts."""
    out, held, rows = [], [], 0
    blocks = text_blocks(column) if len(index.grams) else iter(())
    while True:
        block = next(blocks, None)
        if block is not None and (found := _windows(index, block)) is not None:
            held.append(found)
            rows += len(found[0])
        if held and (block is None or rows >= _TOGETHER):
            out.append(_verify(index, held))
            held, rows = [], 0
        if block is None:
            break
    if not out:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(part) for part in zip(*out))


def _verify(index: PassageIndex, held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    width = max(w.shape[1] for _, _, w, _ in held) + 2 * (int(index.edits.max()) + 1)
    row, item = (np.concatenate([h[k] for h in held]) for k in (0, 1))
    windows, numbers = (np.concatenate([np.pad(h[k], ((0, 0), (0, width - h[k].shape[1]))) for h in held]) for k in (2, 3))
    edits, begin, end = _align(index, item, windows)
    close = np.flatnonzero(edits <= index.edits[item])
    source = index.source[item]
    close = close[np.lexsort((begin[close], item[close], edits[close], (item != source)[close], source[close], row[close]))]
    _, first = np.unique(row[close] * len(index.ids) + source[close], return_index=True)
    close = close[first]
    return (row[close], source[close], edits[close].astype(np.int64), numbers[close, begin[close]].astype(np.int64) - 1,
            numbers[close, end[close] - 1].astype(np.int64))


def _indexes(benchmark: DataFrame, block_size: int) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's texts, each over about block_size bytes."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_size + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        rows = own.toArrow()
        if rows.num_rows:
            yield index_passages(rows.column(0).to_pylist(), rows.column(1).to_pylist())


def find_passages(docs: DataFrame, benchmark: DataFrame, block_size: int = BENCHMARK_BLOCK) -> DataFrame:
    """Benchmark items in texts: doc_id, item_id, edits, and first and last character (end exclusive)."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           *[T.StructField(n, T.LongType()) for n in ("edits", "start", "end")]])
    rows = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, block_size):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, item, *numbers = find_in_texts(shared.value, batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(shared.value.ids[item].tolist(), pa.int64()),
                     *map(pa.array, numbers)], schema.names)

        found = found.union(rows.mapInArrow(search, schema))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, block_size: int = BENCHMARK_BLOCK) -> DataFrame:
    """The rows of docs whose text holds no benchmark item and no segment of one."""
    for index in _indexes(benchmark, block_size):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[find_in_texts(shared.value, batch.column(batch.schema.get_field_index("text")))[0]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
