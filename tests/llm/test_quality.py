"""Quality scores: held-out accuracy on texts made up for the test, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from speechframes.llm.quality import PENALTY, features, fit, good_documents, learn, score_quality


def made_up(n):
    # Invented prose, and the same with deliberately broken formatting.
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 200))]
        bad = rng.random() < 0.2
        if bad:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + " |" for w in words], [words[0]] * len(words)])
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(900)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (1, None), (None, 0)],
                                   "doc_id long, quality int")
    ranker = learn(docs, labels)
    truth = {i: q for i, _, q in rows}
    got = [r for r in score_quality(docs, ranker).collect() if r.held_out]
    assert 200 < len(got) < 400 and np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.95
    kept = good_documents(docs.withColumn("score", docs.doc_id), ranker)
    assert kept.columns == ["doc_id", "text", "score"] and 600 < kept.count() < 850


def test_every_labelled_text_counts(spark):
    # Made-up texts. All but a few of the good ones lack digits, and only those few tell what digits mean.
    good, bad, rare = "plain words here", "PLAIN WORDS!!", "words 123 456 here"
    docs = spark.range(45_000).selectExpr(
        "id as doc_id", f"case when id % 1500 = 7 then '{rare}' when id % 2 = 0 then '{good}' else '{bad}' end as text")
    labels = docs.selectExpr("doc_id", f"cast(text != '{bad}' as int) as quality")
    ranker = learn(docs, labels)
    known = labels.join(docs, "doc_id").where("crc32(cast(doc_id as string)) % 3 != 1").select("text", "quality").toPandas()
    x = features(pa.array(known["text"]))
    whole = fit(x, known["quality"].to_numpy() == 1)
    assert len(x) > 29_000 and np.allclose(ranker.centre, x.mean(axis=0), atol=1e-9)
    assert np.allclose(ranker.weights, whole.weights, atol=1e-4) and np.isclose(ranker.threshold, whole.threshold, atol=1e-4)


def test_the_cost_of_all_pairs_is_least():
    rng = np.random.default_rng(0)
    x, good = rng.normal(size=(60, 3)), rng.random(60) < 0.5
    x[good] += [0.7, -0.4, 0]

    def cost(weights):
        raw = x @ weights
        pairs = np.exp(raw[~good][:, None] - raw[good][None, :])
        return np.log1p(pairs.mean()) + PENALTY / 2 * np.square(weights * x.std(axis=0)).sum()

    found = fit(x, good).weights
    assert all(cost(found) < cost(found + 0.01 * rng.normal(size=3)) for _ in range(50))


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (4, "y " * 100_000), (4, "z")], "doc_id long, text string")
    ranker = learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = score_quality(docs, ranker).collect()
    assert len(got) == 5 and all(r.score == 0.5 and r.predicted == 1 for r in got)
    assert score_quality(docs.limit(0), ranker).count() == 0
    assert fit(np.eye(3), np.array([True, False, True])).scores(np.eye(3)).argmin() == 1
