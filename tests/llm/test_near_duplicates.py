"""Similarity joins against brute force on small made-up texts and vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from hazcast.llm import embedding_dedup, jaccard_join
from hazcast.llm.links import connected_components, linked_groups, local_labels


def made_up_texts(seed=1):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randrange(3, 120))
        for _ in range(draw.randrange(1, 9)):
            copy = list(words)
            for _ in range(draw.randrange(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def shingles(text):
    words = (text or "").lower().replace(".", " ").split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 3)  # large buckets and several cells come up too
    monkeypatch.setattr(jaccard_join, "CELL_ROWS", 4)
    texts = [*made_up_texts(), "one two", "One. Two", None, "", "...", None]
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(frame).collect()}
    sets = [shingles(t) for t in texts]
    assert len(got) == len(texts)
    for k, own in enumerate(sets):
        linked = [j for j, other in enumerate(sets) if j != k and own and other
                  and len(own & other) >= 0.8 * len(own | other)]
        assert got[k].n_links == len(linked), texts[k]
        assert all(got[j].group_id == got[k].group_id for j in linked)
        assert got[k].class_id == (sets.index(own) if own else k)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b, c d e f"), (2, "something else is said here"), (None, "a b c d e f"), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in jaccard_join.one_of_each_group(frame).collect()} == {1, 2, 4, None}


def test_empty_tables(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_link_from_the_threshold_up(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SMALL_BUCKET", 5)
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 6)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((15, 16))
    vectors = [c + draw.standard_normal(16) * s for c in centres for s in (0, 0.02, 0.05, 0.1, 0.3)]
    vectors += [centres[0] + draw.standard_normal(16) * 0.01 for _ in range(30)] + [centres[1] * 7]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None, *[1.0] * 15], [math.inf, *[1.0] * 15], [1.0, 2.0]]
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v]) for k, v in enumerate([*vectors, *odd])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {r.vec_id: r for r in got.collect()}
    scaled = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = scaled @ scaled.T >= 0.95
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= near.sum(1) - 1).all() and found.sum() >= 0.95 * (near.sum() - len(vectors))
    for k in range(len(vectors), len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (-5, -9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{100 + k: 100 for k in range(30)}, -5: -9, -9: -9}


def test_local_labels_name_the_smallest_row_of_each_group():
    draw = np.random.default_rng(5)
    for _ in range(500):
        rows = int(draw.integers(2, 20))
        left, right = draw.integers(0, rows, (2, int(draw.integers(1, 20))))
        expected = list(range(rows))
        for _ in range(rows):
            for a, b in zip(left, right):
                expected[a] = expected[b] = min(expected[a], expected[b])
        assert list(local_labels(rows, left, right)) == expected


def test_long_chains_keep_plans_of_known_size(spark):
    ids = spark.range(300)
    groups = linked_groups(ids.select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b")))
    assert groups.count() == 301
    assert groups.select("component").distinct().count() == 1
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 63
