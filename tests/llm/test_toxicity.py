"""Toxicity scores by held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rechargeflow.llm.toxicity import fit_label_model, fit_toxicity, score_toxicity


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels, ~held)).join(labels, "doc_id").where(held)
    toxic, caught, clean, wrong = scored.agg(
        F.sum("toxic"), F.sum(F.when(F.col("score") >= 0.7, F.col("toxic"))),
        F.sum(1 - F.col("toxic")), F.sum(F.when(F.col("score") >= 0.7, 1 - F.col("toxic")))).first()
    assert caught / toxic > 0.8 and wrong / clean < 0.002


def test_repeated_voters_count_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    good = np.where(truth, rng.random(4000) < 0.7, rng.random(4000) < 0.02)
    noise = np.where(truth, rng.random(4000) < 0.3, rng.random(4000) < 0.2)
    votes = np.column_stack([good, noise, noise, noise, noise]).astype(float)
    known = truth[:1000]
    model = fit_label_model(votes, votes[:1000][known].sum(axis=0), votes[:1000][~known].sum(axis=0), (known.sum(), (~known).sum()))
    assert model.weight[0] > 0.9 and abs(model.weight[1] - 0.25) < 0.1
    assert model.toxic[0] > 5 * model.clean[0]


def test_label_model_against_plain_version():
    """Independent voters whose rates were guessed wrongly from few labels; posteriors are worked out row by row."""
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.1
    rates = [(0.7, 0.01), (0.5, 0.02), (0.6, 0.005), (0.3, 0.01), (0.4, 0.01)]
    votes = np.column_stack([np.where(truth, rng.random(20_000) < a, rng.random(20_000) < b) for a, b in rates]).astype(float)
    guessed = np.full(5, 20.0)
    model = fit_label_model(votes, guessed, guessed / 20, (40, 100), trust=1, steps=60)
    assert np.allclose(model.toxic, [a for a, _ in rates], atol=0.06) and np.allclose(model.clean, [b for _, b in rates], atol=0.01)
    assert abs(model.prior - 0.1) < 0.02 and (model.weight == 1).all()
    for row, got in zip(votes[:300], model.posterior(votes[:300])):
        odds = model.prior / (1 - model.prior)
        for vote, yes, no in zip(row, model.toxic, model.clean):
            odds *= (yes if vote else 1 - yes) / (no if vote else 1 - no)
        assert abs(got - odds / (1 + odds)) < 1e-9


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "word " * 200_000, "c"), (3, "word", "d"), (None, "word", "e")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, None), (3, 1)], "doc_id long, toxic int")
    got = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(got) == 5 and all(0 <= r.score < 0.7 for r in got)
    model = fit_toxicity(docs.limit(0), labels.limit(0))
    assert score_toxicity(docs.limit(0), model).count() == 0
