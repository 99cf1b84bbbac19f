"""Language identification by prediction by partial matching.

Each language has a context tree: how often every byte followed every
context of up to three bytes. The probability of a byte comes from the
longest context that the tree knows; a byte never seen there costs an escape
(distinct followers / (occurrences + distinct followers)) and is looked up in
the next shorter context, down to equal chances for all bytes. The counts are
frozen after training, so a text's code length under a language is the plain
sum of the costs of its bytes, and the shortest code names the language.

A fitted model keeps every context of the texts it learned from. It holds the
exact cost in each language of every byte seen after a context, and one escape
for all bytes not seen there, so its size follows the learned texts.

Defined results: texts that are null or hold no letter are ``und`` with score
0. Other texts get a learned language; equal code lengths go to the
alphabetically first. Repeated rows and null ids give one row each, as in the
input. Without any labelled text no language is known, and all is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazcast.llm.textbytes import row_sums, text_blocks

UNDETERMINED = "und"
ORDER = 3
# Bound of the fit: labelled rows read per language.
ROWS_PER_LANGUAGE = 20_000
_PIECE = 1 << 18


class ContextModel(NamedTuple):
    """Frozen statistics. Contexts are numbered; 0 is the empty one.

    `grams` are the sorted numbers context x (symbols) + symbol of all bytes
    seen after a context, and `costs` their bits in each language. `escapes` are
    the bits that any other byte costs before it is looked up in the context's
    `suffix`.
    """
    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    grams: np.ndarray
    costs: np.ndarray
    escapes: np.ndarray
    suffix: np.ndarray


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every run of four bytes by language, one sum per task.

    Texts are led in by zero bytes, so that their first bytes count too.
    """
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(language: str, keys: np.ndarray, counts: np.ndarray) -> None:
        if language in totals:
            keys = np.concatenate((totals[language][0], keys))
            counts = np.concatenate((totals[language][1], counts))
            keys, where = np.unique(keys, return_inverse=True)
            counts = np.bincount(where, counts).astype(np.int64)
        totals[language] = keys, counts

    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in sorted(set(languages)):
            column = batch.column("text").filter(pa.array(languages == language))
            for block in text_blocks(column):
                keys, counts = np.unique(_grams(block.data, block.offsets), return_counts=True)
                add(language, keys, counts)
    for language, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([language] * len(keys), pa.string()),
            "gram": pa.array(keys.astype(np.int64)), "n": pa.array(counts)})


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in the same row, as one number."""
    wide = data.astype(np.uint32)
    out = wide.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER + 1):
        before = np.zeros_like(wide)
        before[back:] = wide[:-back]
        before[place < back] = 0
        out |= before << np.uint32(8 * back)
    return out


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ContextModel:
    """Learn the context trees from rows of text and lang.

    At most about rows_per_language texts of each language are read, chosen by
    a hash of the text; null labels and texts that are null or empty are left out.
    """
    known = labelled.where("lang IS NOT NULL AND text <> ''").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return ContextModel([], *[np.empty(0)] * 6)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    schema = "lang string, gram long, n long"
    counts = (picked.mapInArrow(_count_grams, schema).groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts.column("lang").to_pylist(), object)
    return _bake(sorted(sizes), names, counts.column("gram").to_numpy(), counts.column("n").to_numpy())


def _bake(languages: list[str], names: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextModel:
    seen = np.unique(np.concatenate([(grams >> (8 * k)) & 255 for k in range(ORDER + 1)] + [np.zeros(1, np.int64)]))
    symbols = np.full(257, len(seen), np.int64)  # the last symbol stands for all bytes never seen
    symbols[seen] = np.arange(len(seen))
    n = len(seen) + 1
    packed = np.zeros(len(grams), np.int64)
    for k in range(ORDER, -1, -1):
        packed = packed * n + symbols[(grams >> (8 * k)) & 255]
    index = np.searchsorted(np.array(languages, object).astype(str), names.astype(str))

    known = np.zeros(1, np.int32)  # number of the longest known context by its last symbols
    made, shorter, lower = 0, np.empty(0, np.int64), np.empty(0)
    parts = []
    for order in range(ORDER + 1):
        keys, where = np.unique(packed % n ** (order + 1), return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        np.add.at(table, (where, index), counts)
        context, group = np.unique(keys // n, return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, group, table)
        np.add.at(kinds, group, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            own = -np.log2(table / (total + kinds)[group])
        # What follows a context was also seen after the context's suffix.
        below = lower[np.searchsorted(shorter, keys % n ** order)] if order else 8.0
        cost = np.where(table > 0, own, below + escape[group])
        suffix = known[context % n ** (order - 1)] if order else np.zeros(1, np.int32)
        parts.append(((made + group) * n + keys % n, cost.astype(np.float32), escape.astype(np.float32), suffix))
        if order:
            known = np.tile(known, n)
            known[context] = made + np.arange(len(context))
        made, shorter, lower = made + len(context), keys, cost
    return ContextModel(languages, symbols.astype(np.int32), known, *[np.concatenate(p) for p in zip(*parts)])


def _byte_costs(model: ContextModel, context: np.ndarray, symbols: np.ndarray, n: int) -> np.ndarray:
    """Bits of each symbol after its context, by language."""
    bits = np.zeros((len(symbols), len(model.languages)))
    left = np.arange(len(symbols))
    while len(left):
        gram = context.astype(np.int64) * n + symbols[left]
        at = np.minimum(np.searchsorted(model.grams, gram), len(model.grams) - 1)
        found = model.grams[at] == gram
        bits[left[found]] += model.costs[at[found]]
        left, context = left[~found], context[~found]
        bits[left] += model.escapes[context]
        bits[left[context == 0]] += 8.0
        left, context = left[context > 0], model.suffix[context[context > 0]]
    return bits


def code_lengths(model: ContextModel, column: pa.Array) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    n = int(model.symbols[-1]) + 1
    out = np.zeros((len(column), len(model.languages)))
    for block in text_blocks(column, _PIECE):
        for low in range(0, len(block.data), _PIECE):  # a long text is summed piece by piece
            start = max(0, low - ORDER)
            symbols = model.symbols[block.data[start:low + _PIECE]]
            offsets = np.clip(block.offsets - start, 0, len(symbols))
            context = np.zeros(len(symbols), np.int64)
            place = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
            if start and block.offsets[0] < start:
                place += ORDER  # the row began earlier
            for back in range(ORDER, 0, -1):
                before = np.full(len(symbols), model.symbols[0])
                before[back:] = symbols[:-back]
                before[place < back] = model.symbols[0]
                context = context * n + before
            bits = _byte_costs(model, model.contexts[context], symbols, n)
            bits[:low - start] = 0
            out[block.first:block.last] += row_sums(bits, offsets)
    return out


def identify(docs: DataFrame, model: ContextModel, keep: list[str]) -> DataFrame:
    """Columns `keep` of every row, with lang_pred and score appended.

    score is the chance of the predicted language if all learned ones are
    equally likely beforehand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter, prediction, score = (_free(name, keep) for name in ("has_letter", "lang_pred", "score"))
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(_free("text_in", keep)),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letter))
    schema = T.StructType([*rows.schema.fields[:len(keep)], T.StructField(prediction, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            if model.languages:
                bits = code_lengths(model, batch.column(len(keep)))
            else:
                bits = np.zeros((batch.num_rows, 1))
            best = bits.argmin(1)
            chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            lettered = batch.column(len(keep) + 1).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(names[np.where(lettered, best, -1)], pa.string()),
                 pa.array(np.where(lettered, chance, 0.0))], [f.name for f in schema])

    return rows.mapInArrow(predict, schema)


def _free(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The third whose id has checksum remainder 1 is held out of the training.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return (identify(docs, model, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
