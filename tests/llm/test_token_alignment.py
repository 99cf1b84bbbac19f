"""Token alignment against a plain version that encodes whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from hazcast.llm import token_alignment as ta

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = ["word", " word", "don't", "  ", " ", "\n", "é", "ß", "日本", "　", " ", "▁", "😀", "x", ".", " 12", "<|endoftext|>",
          "</s>", "<0x41>", "\x00", "\x1f", "\x85", "Straße ", "привет ", "мир", "unbelievably", ",", "\t", "é"]


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(1, 30))) for _ in range(300)]
    return [*texts, None, "", " ", "a", "long " * 5000, "x" * 20000, texts[0], texts[0]]


def plain_version(texts):
    """Counts, links and group text of each text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(TOKENIZERS, ta.FILE_A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, ta.FILE_B))
    byte_of = {c: bytes([n]) for c, n in ta._byte_alphabet().items()}
    for text in texts:
        a_tokens = [(i, b"".join(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                    for i in b.encode(text)] if text else []
        joined = (" " + (text or "")).encode()
        if not b"".join(t for _, t in a_tokens) == b"".join(t for _, t in b_tokens) == joined:
            yield [], [], [], []
            continue
        spans = []
        for tokens in (a_tokens, b_tokens):
            at, placed = 0, []
            for i, t in tokens:
                placed.append((i, at, at + len(t)))
                at += len(t)
            spans.append(placed)
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, ia, ib, links = [], 0, 0, []
        for end in common:
            sides = []
            for placed, first in zip(spans, (ia, ib)):
                last = first
                while last < len(placed) and placed[last][2] <= end:
                    last += 1
                sides.append(placed[first:last])
            ia, ib = ia + len(sides[0]), ib + len(sides[1])
            links += [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in sides))
        yield a_tokens, b_tokens, groups, links


@pytest.mark.parametrize("common", [0, 300, 1 << 20])
def test_alignment_is_that_of_whole_texts(spark, odd_texts, common, tmp_path):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").withColumnRenamed("doc_id", "row")
    tokens = ta.align_tokens(docs.selectExpr("row AS doc_id", "text", "1 AS pairs").repartition(3),
                             os.path.join(TOKENIZERS, ta.FILE_A), os.path.join(TOKENIZERS, ta.FILE_B))
    tokens.withColumnRenamed("doc_id", "row").write.parquet(str(tmp_path / "tokens"))
    stored = spark.read.parquet(str(tmp_path / "tokens"))
    got = {r.row: r for r in ta.with_pair_counts(stored, ta.pair_counts(stored), common).collect()}
    expected = list(plain_version(odd_texts))
    assert len(got) == len(odd_texts)
    rows_with = Counter(pair for *_, links in expected for pair in set(links))
    best = {}
    for (a, _), n in rows_with.items():
        best[a] = max(best.get(a, 0), n)
    assert sum(bool(links) for *_, links in expected) > 100
    for row, (a, b, groups, links) in enumerate(expected):
        r = got[row]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(groups), len(links), ";".join(groups)), odd_texts[row]
        assert r.count_sum == sum(rows_with[p] for p in links)
        assert r.n_best == sum(rows_with[p] == best[p[0]] for p in links)


def test_documents(spark, tmp_path):
    rows = [(1, "the cat sat", "x"), (2, None, "x"), (3, "", None), (None, "the cat", "y"), (3, "the ▁", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").write.parquet(str(tmp_path / "documents.parquet"))
    got = ta.align_documents(spark, str(tmp_path), TOKENIZERS).collect()
    assert len(got) == 5
    by_text = {(r.doc_id, r.n_a): r for r in got}
    assert by_text[2, 0].groups_sha256 == by_text[3, 0].groups_sha256 == ""
    cat = by_text[None, 2]
    assert (cat.n_groups, cat.n_links, cat.n_best, cat.count_sum) == (2, 2, 2, 4)
    assert len(cat.groups_sha256) == len(hashlib.sha256().hexdigest())
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    assert ta.align_documents(spark, str(tmp_path / "none"), TOKENIZERS).collect() == []
