"""Model queries: held-out quality, exact least-squares cross-checks and coverage."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.operators.bayes import fit_token_bayes, predict_token_bayes
from tableprep.plans import layoffs_models
from tableprep.plans.gym import load_gym, unique_members

from .conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def auc(scores, labels):
    """Area under the ROC curve by the rank-sum statistic (ties get half credit)."""
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def unique_ids(spark, folder):
    return {r.id for r in unique_members(load_gym(spark, folder)).select("id").collect()}


def test_industry_prediction_rows_are_the_remaining_gaps(spark, odd_dir):
    lacking, _ = layoffs_models.industry_gaps(layoffs_models.load_layoffs(spark, odd_dir))
    out = layoffs_models.industry_prediction(spark, odd_dir)
    assert sorted(map(tuple, out.select(*layoffs_models.LAYOFF_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, lacking.collect()), key=repr)
    rows = out.collect()
    assert all(r.predicted_industry and 0.0 <= r.confidence <= 1.0 for r in rows)


def test_industry_model_held_out_accuracy(spark, mid_dir):
    _, known = layoffs_models.industry_gaps(layoffs_models.load_layoffs(spark, mid_dir))
    fold = F.xxhash64(*layoffs_models.LAYOFF_COLUMNS) % 5
    train, test = known.where(fold != 0), known.where(fold == 0)
    model = layoffs_models.fit_industry_model(train)
    scored = layoffs_models.predict_industry(model, test).select("industry", "predicted_industry").collect()
    accuracy = np.mean([r.industry == r.predicted_industry for r in scored])
    counts = {}
    for r in scored:
        counts[r.industry] = counts.get(r.industry, 0) + 1
    majority = max(counts.values()) / len(scored)
    assert accuracy >= 0.8 and accuracy > majority + 0.3


def brute_force_bayes(train, queries, alpha):
    """Exact multinomial naive Bayes posteriors over every label, in plain Python."""
    labels = sorted({y for y, _ in train})
    vocab = {t for _, ts in train for t in ts}
    docs = {c: sum(1 for y, _ in train if y == c) for c in labels}
    counts = {c: {} for c in labels}
    for y, ts in train:
        for t in ts:
            counts[y][t] = counts[y].get(t, 0) + 1
    totals = {c: sum(counts[c].values()) for c in labels}
    out = []
    for ts in queries:
        scores = {c: math.log(docs[c] / len(train)) + sum(
            math.log((counts[c].get(t, 0) + alpha) / (totals[c] + alpha * len(vocab))) for t in ts) for c in labels}
        top = max(scores.values())
        best = min(c for c in labels if scores[c] == top)
        norm = sum(math.exp(v - top) for v in scores.values())
        out.append((best, 1.0 / norm))
    return out


def test_token_bayes_matches_brute_force(spark):
    # Made-up labelled token lists: repeated tokens, unseen tokens, an empty list, rare labels.
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    train = []
    for i in range(300):
        label = ["a", "b", "c", "d"][min(3, int(rnd.expovariate(1.2)))]
        bias = {"a": 0, "b": 8, "c": 16, "d": 24}[label]
        train.append((label, [words[(bias + int(rnd.expovariate(0.3))) % 30] for _ in range(rnd.randint(0, 6))]))
    queries = [[], ["w0"], ["w0", "w0", "w9"], ["unseen"], ["w24", "unseen", "w25"], ["w3", "w17", "w29"]]
    queries += [[words[rnd.randrange(30)] for _ in range(rnd.randint(1, 8))] for _ in range(40)]
    for alpha in (1.0, 0.01):
        model = fit_token_bayes(spark.createDataFrame(train, "y string, tokens array<string>"), "y", "tokens", alpha)
        rows = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "i int, tokens array<string>")
        got = {r.i: (r.label, r.p) for r in predict_token_bayes(model, rows, "tokens", "label", "p").collect()}
        for i, (label, p) in enumerate(brute_force_bayes(train, queries, alpha)):
            assert got[i][0] == label
            assert abs(got[i][1] - p) < 1e-9


def test_forecast_of_a_short_series_carries_the_last_total(spark):
    # Made-up three-month series: too short for any fit.
    series = spark.createDataFrame(
        [("2024-01-01", 0, 10.0), ("2024-02-01", 1, 0.0), ("2024-03-01", 2, 7.0)],
        "month string, t int, laid_off double").select(F.to_date("month").alias("month"), "t", "laid_off")
    rows = layoffs_models.forecast_months(series).orderBy("horizon").collect()
    assert [r.forecast for r in rows] == [7.0] * layoffs_models.HORIZON
    assert all(r.lower is None and r.upper is None for r in rows)


def test_scores_by_label_are_shuffled_without_the_tokens(spark):
    rows = spark.createDataFrame([("x", ["a", "b"]), ("y", ["b", "c"])], "label string, tokens array<string>")
    scored = predict_token_bayes(fit_token_bayes(rows, "label", "tokens", 0.01), rows.select("tokens"), "tokens", "guess", "p")
    plan = scored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_label = [line for line in plan if "Aggregate [" in line and "sum(bonus" in line]
    assert by_label and not any("__q" in line for line in by_label)
    assert {r.guess for r in scored.collect()} == {"x", "y"}
