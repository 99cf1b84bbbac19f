"""Ranked search against scoring every text."""

import math
import random
import re
from collections import Counter

import pytest

from hazcast.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["the", "The", "of", "rain", "RAIN", "storm", "é", "É", "日本", "x1", "river", "flood", "and", "-", "a_b", "ii", "　"]


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, queries, top):
    """Score of every text for every query, by the plain formula."""
    counted = [(doc_id, Counter(terms_of(text)), len(terms_of(text))) for doc_id, text in docs]
    n_texts, n_terms = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item_id, text in set(queries):
        scores = []
        for doc_id, c, n in counted:
            damping = 25 + 75 * n * n_texts // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out |= {(item_id, i + 1, s[2], -s[0]) for i, s in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top])}
    return out


@pytest.mark.parametrize("top, width, postings", [(10, 4, 1 << 19), (3, 1, 2000), (1, 7, 500)])
def test_ranks_are_those_of_all_scores(spark, monkeypatch, top, width, postings):
    monkeypatch.setattr(rs, "WIDTH", width)
    monkeypatch.setattr(rs, "POSTINGS", postings)
    draw = random.Random(top)
    docs = [(i, " ".join(draw.choices(WORDS, k=draw.choice([0, 1, 3, 20, 200])))) for i in range(2500)]
    docs += [(3000 + i, "storm flood river rain") for i in range(400)] + [(None, "storm"), (9000, None), (9001, "storm " * 30000)]
    draw.shuffle(docs)
    queries = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(1, 12)))) for i in range(30)]
    queries += [(40, "storm flood river rain"), (41, "unseen"), (42, ""), (43, None), (40, "storm"), queries[0]]
    got = rs.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                    spark.createDataFrame(queries, "item_id long, text string"), top, block_size=400).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_ranks(docs, [q for q in queries if q[1]], top), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "storm")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "storm")], "item_id long, text string")
    assert rs.search(docs.where("false"), queries).collect() == []
    assert rs.search(docs, queries.where("false")).collect() == []
    assert rs.search(docs.withColumn("text", docs.text.substr(1, 0)), queries).collect() == []


def test_benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "storm", 5), (2, "calm", 6)], "doc_id long, text string, score int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", "Storm!")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = rs.search_benchmark(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 1, math.floor(1000 * math.log(2)) * (1_000_000_000 // 1800))]
