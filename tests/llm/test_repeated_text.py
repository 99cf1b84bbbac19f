"""Repeated passages against a search of every window."""

import hashlib
import random
from collections import defaultdict

import pytest

from hazcast.llm import repeated_text as rt


def plain_version(texts, length, keep_first):
    """Bytes of each text that lie in a window with another copy (an earlier one, if the first stays)."""
    places = defaultdict(list)
    for row, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((row, at))
    covered = [set() for _ in texts]
    for found in places.values():
        for row, at in found[1 if keep_first else 0:] if len(found) > 1 else []:
            covered[row].update(range(at, at + length))
    return covered


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(8)

    def fresh(size):
        return "".join(draw.choices("abcdé \n", k=size))

    passages = [fresh(n) for n in (30, 45, 60, 90, 300)]
    texts = [fresh(draw.randrange(80)) + draw.choice(passages) + fresh(draw.randrange(80)) for _ in range(150)]
    texts += [fresh(20) + draw.choice(passages)[draw.randrange(9):] for _ in range(50)]
    return [*texts, None, "", "a" * 700, "ab" * 500, texts[0], texts[0], passages[4] * 2, "x" * 39, "y" * 40, "z" * 41]


@pytest.mark.parametrize("keep_first, crowd", [(True, 1000), (False, 1000), (True, 3), (False, 3)])
def test_removed_bytes_are_those_of_every_window(spark, odd_texts, keep_first, crowd):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in rt.without_repeats(docs, 40, keep_first, 10, crowd).collect()}
    texts = [(t or "").encode() for t in odd_texts]
    assert len(got) == len(texts)
    for doc_id, covered in enumerate(plain_version(texts, 40, keep_first)):
        row = got[doc_id]
        assert {i for r in row.removed for i in range(r.start, r.end)} == covered, doc_id
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert row.kept == bytes(b for i, b in enumerate(texts[doc_id]) if i not in covered)
        assert row.n_bytes == len(texts[doc_id])


def test_documents(spark, tmp_path):
    draw = random.Random(1)
    shared = "".join(draw.choices("abcdefgh ", k=400))
    rows = [(1, shared), (2, f"before {shared} after"), (2, f"before {shared[1:]}"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in rt.repeated_passages(spark, str(tmp_path)).collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(got, key=str) == sorted([(1, 400, 400, 1, digest("")), (2, 413, 400, 1, digest("before  after")),
                                           (2, 406, 0, 0, digest(rows[2][1])), (None, 0, 0, 0, digest(""))], key=str)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    assert rt.repeated_passages(spark, str(tmp_path / "none")).collect() == []
