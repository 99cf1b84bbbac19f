"""License scan by winnowed fingerprints and banded alignment.

License wordings and texts are compared as lower-case words. Of the hashes of
all runs of three words, winnowing keeps the smallest of every two neighbours,
so a shared run of four words always leaves a shared fingerprint. An inverted
index of the wordings' fingerprints names the candidates in a text and the
diagonal they lie on; an alignment within a band around it counts the matched
words. A long wording is aligned only where a fiftieth as many fingerprints as it
has words are shared; 80 % of its words in order leave more, unless changes
break them up after every third word. A wording is reported where at least 80 %
of its words match in order.

Defined results: null and empty texts hold no license. Of overlapping matches
the one is reported that explains most: words matched, less those missing from
the wording and those inserted in the text; then the one that begins first.
Repeated rows and null ids are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazcast.llm.license_texts import NOTICES
from hazcast.llm.textbytes import Block, Words, mixed, text_blocks, words_of

RUN = 3
COVERAGE = 0.8
_STEP = 1 << 32  # one matched word, in values that also hold where the match began


class LicenseIndex(NamedTuple):
    """Words of all wordings, and their fingerprints with wording and place."""
    names: list[str]
    words: np.ndarray
    offsets: np.ndarray
    prints: np.ndarray
    wording: np.ndarray
    place: np.ndarray


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowed hashes of word runs, the word each begins at, and its row."""
    hashes, offsets = words.hashes, words.offsets
    if len(hashes) < RUN:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs = hashes[:1 - RUN].copy()
    for k in range(1, RUN):
        runs = mixed(runs * np.uint64(3) + hashes[k:len(hashes) - RUN + 1 + k])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:len(runs)] == row[RUN - 1:]
    runs[~inside] = np.iinfo(np.uint64).max
    least = np.ones(len(runs), bool)  # smallest of its pair, on either side
    least[1:-1] = (runs[1:-1] <= runs[2:]) | (runs[1:-1] < runs[:-2])
    at = np.flatnonzero(inside & least)
    return runs[at], at, row[at]


def index_licenses(wordings: dict[str, str]) -> LicenseIndex:
    column = pa.array(wordings.values(), pa.string())
    (block,) = text_blocks(column, 1 << 40)
    words = words_of(block)
    prints, at, wording = fingerprints(words)
    order = np.argsort(prints, kind="stable")
    return LicenseIndex(list(wordings), words.hashes, words.offsets, prints[order], wording[order],
                        (at - words.offsets[wording])[order])


def _find(index: LicenseIndex, block: Block) -> Iterator[tuple[int, str, float, int, int]]:
    """Row, license, coverage, first and last character of each match in a block."""
    words = words_of(block)
    prints, at, row = fingerprints(words)
    first = np.searchsorted(index.prints, prints)
    known = np.flatnonzero(index.prints.take(first, mode="clip") == prints)
    if not len(known):
        return
    times = np.searchsorted(index.prints, prints[known], "right") - first[known]
    entry = np.repeat(first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
    at, row, wording = np.repeat(at[known], times), np.repeat(row[known], times), index.wording[entry]
    sizes = np.diff(index.offsets)
    band = 4 + sizes // 8
    lane = (at - index.place[entry]) // band[wording] + (1 << 30)
    key = (row * len(sizes) + wording) << 32 | lane
    keys, counts = np.unique(key, return_counts=True)
    total = counts.copy()
    for side in (-1, 1):  # an alignment spans the neighbouring bands as well
        beside = np.searchsorted(keys, keys + side).clip(max=len(keys) - 1)
        total += np.where(keys[beside] == keys + side, counts[beside], 0)
    own = sizes[(keys >> 32) % len(sizes)]
    # A long wording can't occur twice within neighbouring bands, so the fullest of them is enough.
    before = np.concatenate(([0], np.where(np.diff(keys) == 1, total[:-1], 0)))
    after = np.concatenate((np.where(np.diff(keys) == 1, total[1:], 0), [0]))
    keys = keys[(total >= own // 50) & ((own < 100) | (total > before) & (total >= after))]
    regions = np.stack(((keys >> 32) // len(sizes), (keys >> 32) % len(sizes), (keys & 0xFFFFFFFF) - (1 << 30)))
    matches = []
    for row, wording, place in regions.T:
        start = place * band[wording] - band[wording]
        found = _align(index.words[index.offsets[wording]:index.offsets[wording + 1]], words.hashes,
                       start, 3 * band[wording], words.offsets[row], words.offsets[row + 1])
        if found[0] >= COVERAGE * sizes[wording]:
            matched, begin, end = found
            unexplained = sizes[wording] - matched + end - begin - matched
            matches.append((row, unexplained - matched, begin, end, wording, matched))
    taken: list[tuple[int, int, int]] = []
    for row, _, begin, end, wording, matched in sorted(matches):
        if any(r == row and begin < e and b < end for r, b, e in taken):
            continue
        taken.append((row, begin, end))
        text = block.data[block.offsets[row]:words.ends[end - 1]]
        letters = (text & 0xC0) != 0x80
        yield (block.first + row, index.names[wording], matched / sizes[wording],
               int(letters[:words.starts[begin] - block.offsets[row]].sum()), int(letters.sum()))


def _align(wording: np.ndarray, text: np.ndarray, start: int, width: int, low: int, high: int) -> tuple[int, int, int]:
    """Most words matched in order on the band's diagonals, and the first and last word of the match."""
    best, begin, end = 0, 0, 0
    values = np.zeros(width, np.int64)
    for k, word in enumerate(wording):
        at = start + k + np.arange(width)
        same = (at >= low) & (at < high) & (text.take(at, mode="clip") == word)
        matched = np.where(same, np.where(values == 0, at, values) + _STEP, values)
        matched[:-1] = np.maximum(matched[:-1], values[1:])
        values = np.maximum.accumulate(matched)
        if values[-1] // _STEP > best:
            lane = int(np.argmax(values))
            best, begin, end = int(values[lane] // _STEP), int(values[lane] % _STEP), int(at[lane]) + 1
        if best + len(wording) - k - 1 < COVERAGE * len(wording):
            break  # the rest can't make up for the words missed
    return best, begin, end


def find_licenses(docs: DataFrame, wordings: dict[str, str]) -> DataFrame:
    """License wordings in texts: doc_id, license, coverage, and first and last character."""
    shared = docs.sparkSession.sparkContext.broadcast(index_licenses(wordings))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match for block in text_blocks(batch.column("text")) for match in _find(shared.value, block)]
            rows, names, coverage, start, end = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(coverage, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["doc_id", "license", "coverage", "start", "end"])

    identifier = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {identifier}, license string, coverage double, start long, end long")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license wording found in a document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), NOTICES)
