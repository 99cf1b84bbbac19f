"""Language, quality and mixing on small made-up texts, held-out rows included."""

import random

import numpy as np

import corpus_pipeline
from hazcast.llm import language_id, linear_text, mixing, quality

WORDS = {"xx": "lorano metira solune parite vadomi", "yy": "kschtorf bruchtz wälder gnoph stürz", "zz": "ñoqui açao luço peñu drã"}


def texts_of(language, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS[language].split(), k=draw.randrange(3, 40))) for _ in range(count)]


def test_languages_of_held_out_texts(spark):
    rows = [(lang, text) for lang in WORDS for text in texts_of(lang, 30, 1)] + [(None, "metira"), ("xx", None)]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"))
    new = [(None, lang, text, 1.0) for lang in WORDS for text in texts_of(lang, 20, 2)]
    new += [(1, "und", text, 1.0) for text in (None, "", "12 + 3 = 15!")] + [(1, "xx", "metira solune " * 30_000, 1.0)]
    frame = spark.createDataFrame(new, "doc_id long, lang string, text string, score double")
    got = language_id.identify(frame, model, ["doc_id", "lang", "score"]).collect()
    assert len(got) == len(new)
    assert all(r.lang == r.lang_pred and 0 <= r.score_ <= 1 for r in got)


def test_code_lengths_are_those_of_the_context_tree(spark):
    """A plain walk from the longest context down costs the same as the baked tables."""
    texts = ["abracadabra", "abcabcab"]
    model = language_id.fit(spark.createDataFrame([("l", t) for t in texts], "lang string, text string"))
    padded = ["\0\0\0" + t for t in texts]

    def cost(context, letter):
        followers = [t[k] for t in padded for k in range(3, len(t)) if t[k - len(context):k] == context]
        below = 8.0 if not context else None
        kinds = len(set(followers))
        if letter in followers:
            return -np.log2(followers.count(letter) / (len(followers) + kinds))
        escape = -np.log2(kinds / (len(followers) + kinds)) if followers else 0.0
        return escape + (below if below is not None else cost(context[1:], letter))

    import pyarrow as pa
    for text in ("abra", "cab", "bazz", "d"):
        led = "\0\0\0" + text
        expected = sum(cost(led[k - 3:k], led[k]) for k in range(3, len(led)))
        assert np.isclose(language_id.code_lengths(model, pa.array([text]))[0, 0], expected, atol=1e-3)


def test_rare_contexts_of_many_languages_are_kept():
    """Costs stay exact for bytes that only one of many languages has seen after a context."""
    languages = [f"l{k:03d}" for k in range(150)]
    texts = [np.frombuffer(("\0\0\0" + chr(97 + k % 26) + chr(97 + k // 26) + "q!").encode(), np.uint8).astype(np.int64) for k in range(150)]
    grams = np.array([[t[k] | t[k - 1] << 8 | t[k - 2] << 16 | t[k - 3] << 24 for k in range(3, 7)] for t in texts])
    model = language_id._bake(languages, np.repeat(np.array(languages, object), 4), grams.ravel(), np.ones(600, np.int64))
    import pyarrow as pa
    bits = language_id.code_lengths(model, pa.array([bytes(t[3:].tolist()).decode() for t in texts]))
    assert (bits.argmin(1) == np.arange(150)).all()
    assert np.allclose(bits.min(1), 4, atol=1e-3)  # one byte seen once after each context


def test_only_empty_labelled_texts_give_no_language(spark):
    frame = spark.createDataFrame([(1, "xx", ""), (2, None, "text")], "doc_id long, lang string, text string")
    got = language_id.identify(frame, language_id.fit(frame), ["doc_id"]).collect()
    assert [r.lang_pred for r in got] == ["und", "und"]


def test_no_labels_give_no_language(spark):
    frame = spark.createDataFrame([(1, None, "text")], "doc_id long, lang string, text string")
    assert language_id.identify(frame, language_id.fit(frame), ["doc_id"]).first().lang_pred == "und"


def labelled(spark):
    draw = random.Random(4)
    rows = []
    for k in range(300):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(5, 60))]
        good = k % 3 > 0
        rows.append((k, " ".join(words if good else [w + " ***" for w in words]), int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "w1 w2"), (5, "w3")], "doc_id long, text string")
    return docs, spark.createDataFrame([(k, q) for k, _, q in rows] + [(None, 1), (7, None)], "doc_id long, quality int")


def test_quality_of_held_out_texts(spark):
    docs, labels = labelled(spark)
    weights = linear_text.fit(docs, labels.where("doc_id % 4 <> 2"), ["quality"])
    scores = [(r.doc_id, r.score) for r in quality.score_texts(docs, weights).collect()]
    assert len(scores) == 304 and all(0 <= s <= 1 for _, s in scores)
    held_out = [(k % 3 > 0) == (s >= quality.GOOD) for k, s in scores if k is not None and k < 300 and k % 4 == 2]
    assert np.mean(held_out) > 0.95
    nothing = linear_text.fit(docs, labels.where("false"), ["quality"])
    assert {r.score for r in quality.score_texts(docs, nothing).collect()} == {0.5}


def test_mix_meets_its_targets(spark):
    docs, labels = labelled(spark)
    weights, steps = mixing.fit_mix(docs, labels, mixing.DOMAINS, {"good": 0.9, "poor": 0.1})
    rows = mixing.with_rates(docs, weights, steps, ["doc_id"]).collect()
    tokens = sum(np.array(r.chances) * r.tokens * r.rate for r in rows)
    assert len(rows) == 304 and min(r.rate for r in rows) >= 0
    assert np.allclose(tokens / tokens.sum(), [0.9, 0.1], atol=0.01)
    drawn = mixing.with_rates(docs, weights, steps, docs.columns, mixed_only=True)
    assert drawn.columns == docs.columns and 150 < drawn.count() < 300


def test_mixing_thins_poor_documents_only(spark, tmp_path, monkeypatch):
    docs, labels = labelled(spark)
    docs = docs.where("doc_id < 300 AND (doc_id % 3 > 0 OR doc_id < 90)").checkpoint()
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    good, poor = ({r.doc_id for r in docs.where(f"doc_id % 3 {test} 0 AND text <> 'w3'").collect()} for test in (">", "="))
    kept = {r.doc_id for r in corpus_pipeline.mix_to_target_weights(spark, docs, str(tmp_path)).collect()}
    assert good <= kept and not poor <= kept
    monkeypatch.setattr(mixing, "TARGETS", {"good": 0.5, "poor": 0.5})  # more poor text than there is
    kept = {r.doc_id for r in corpus_pipeline.mix_to_target_weights(spark, docs, str(tmp_path)).collect()}
    assert good | poor <= kept
