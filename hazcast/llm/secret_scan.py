"""Secret scan with a trigram index.

Every rule is a regular expression. The runs of letters that any match must
contain give the rule a Boolean trigram query: all trigrams of a literal, and
one of the alternatives of a choice. Texts are indexed by the trigrams that
some rule asks for; a document whose postings meet a rule's query is a
candidate, and the expression itself then decides. A rule without a mandatory
trigram, such as a run of hex digits, has every text as a candidate.

Texts are searched by Spark's own string functions only. Matches are the
leftmost non-overlapping ones of each rule; one that fails the rule's least
length is dropped, and the search goes on behind it.

Defined results: null and empty texts have no matches. Repeated rows and null
ids get a row each. Places are in characters, the end exclusive.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    """A pattern, and the least length of the given group of a match."""
    kind: str
    pattern: str
    group: int
    least: int


RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 27),
]
# Candidates take under 100 bytes each, so this many can go to every task.
_BROADCAST_ROWS = 100_000


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match needs, in lower case: of each item of the list, one set of trigrams in full."""
    needs, literal = [], ""

    def close() -> None:
        nonlocal literal
        trigrams = frozenset(literal[k:k + 3] for k in range(len(literal) - 2))
        if trigrams:
            needs.append([trigrams])
        literal = ""

    def walk(parts) -> None:
        nonlocal literal
        for kind, value in parts:
            if kind is sre.LITERAL:
                literal += chr(value).lower()
                continue
            if kind is sre.SUBPATTERN:
                walk(value[3])
                continue
            close()
            if kind is sre.BRANCH:
                choices = [_all_of(part) for part in value[1]]
                if all(choices):
                    needs.append(choices)
            elif kind is sre.MAX_REPEAT and value[0] > 0:
                walk(value[2])
                close()

    def _all_of(parts) -> frozenset[str]:
        """Trigrams of the plain literals of one alternative."""
        found, run = set(), ""
        for kind, value in [*parts, (None, None)]:
            if kind is sre.LITERAL:
                run += chr(value).lower()
            else:
                found.update(run[k:k + 3] for k in range(len(run) - 2))
                run = ""
        return frozenset(found)

    walk(sre_parser.parse(pattern))
    close()
    return needs


def _meets(needs: list[list[frozenset[str]]], postings: Column) -> Column:
    out = F.lit(True)
    for choices in needs:
        one = F.lit(False)
        for trigrams in choices:
            one = one | (F.size(F.array_intersect(postings, F.array(*map(F.lit, sorted(trigrams))))) == len(trigrams))
        out = out & one
    return out


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id and the rules (an array of kinds) whose trigram query its postings meet."""
    queries = {rule.kind: needs for rule in rules if (needs := trigram_query(rule.pattern))}
    asked = sorted({t for needs in queries.values() for choices in needs for one in choices for t in one})
    # One posting for each trigram and document; the same trigram of two rows of one id is one posting.
    lower = docs.select("doc_id", F.lower("text").alias("text"))
    postings = lower.select("doc_id", F.explode(F.array_compact(F.array(*[
        F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked]))).alias("trigram"))
    met = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("postings"))
    kinds = F.array_compact(F.array(*[F.when(_meets(needs, F.col("postings")), F.lit(kind)) for kind, needs in queries.items()]))
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule) -> Column:
    """Array of (start, end) of the rule's matches in text."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    # Matches and the pieces between them make up the text, so lengths give places.
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda piece: F.char_length(piece))
    sizes = F.transform(whole, lambda match: F.char_length(match))
    tested = sizes if rule.group == 0 else F.transform(
        F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda match: F.char_length(match))
    parts = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), tested.alias("tested"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        span = F.array(F.struct(start.alias("start"), (start + part["size"]).alias("end")))
        return F.struct((start + F.coalesce(part["size"], F.lit(0))).alias("at"),
                        F.when(part["tested"] >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, empty, add, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """doc_id and a column of (start, end) spans for each rule, for every row of docs."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = candidates(docs, rules).checkpoint()
    few = found.count() <= _BROADCAST_ROWS
    named = found.withColumnRenamed("doc_id", "candidate")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(named) if few else named, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int>>)")
    columns = []
    for rule in rules:
        indexed = bool(trigram_query(rule.pattern))
        # A cheap test first: most texts have no match, and then no places to work out.
        likely = F.array_contains("kinds", rule.kind) if indexed else F.col("text").rlike(_at_least(rule))
        columns.append(F.when(likely, _spans(rule)).otherwise(nothing).alias(rule.kind))
    return rows.select("doc_id", *columns)


def _at_least(rule: Rule) -> str:
    """The pattern of one repeated class, asked for in its least length."""
    return rule.pattern[:-1] + f"{{{rule.least}}}" if rule.group == 0 and rule.pattern.endswith("]+") else rule.pattern


def span_text(rules: list[Rule]) -> Column:
    """kind:start:end of all spans by start, then in the order of the rules."""
    def named(place: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("rule"), F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("text")))

    spans = F.concat(*[named(k, rule.kind) for k, rule in enumerate(rules)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the first three kinds, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(span_text(RULES[:3]), 256).alias("base_sha256"), span_text(RULES).alias("spans"))
