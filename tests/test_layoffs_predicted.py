"""Predicted industries and the rolling forecast: contracts, held-out companies, and fits made anew."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.functions.text import fold_spacing_case
from tableprep.operators import bayes
from tableprep.plans import layoffs, layoffs_analytics, layoffs_backtest, layoffs_models, layoffs_predicted
from tableprep.schemas import LAYOFF_COLUMNS, LAYOFFS_SCHEMA
from tests.conftest import assert_same_bag, rows_of


def test_only_missing_industries_are_predicted(spark, odd_dir):
    got = layoffs_predicted.industry_fill_predicted(spark, odd_dir).cache()
    before = layoffs.drop_unreported(layoffs_analytics.industry_fill_by_company(spark, odd_dir))
    others = [c for c in LAYOFF_COLUMNS if c != "industry"]
    assert_same_bag(rows_of(got.select(*others)), rows_of(before.select(*others)))
    assert_same_bag(rows_of(got.where("not predicted").select(*LAYOFF_COLUMNS).where("trim(industry) != ''")), rows_of(before.where("trim(industry) != ''")))
    assert got.where("predicted != (confidence is not null) or confidence < 0.8 or confidence > 1").isEmpty()
    known = {r[0] for r in before.select("industry").distinct().collect()}
    assert {r[0] for r in got.where("predicted").select("industry").distinct().collect()} <= known - {None, ""}


def test_companies_without_any_industry(spark, small_dir):
    # A tenth of the companies lose all industries; in addition made-up ones whose place tells the industry.
    raw = layoffs.load_layoffs(spark, small_dir)
    fold = fold_spacing_case("company")
    blanked = F.coalesce(F.pmod(F.xxhash64(fold), F.lit(10)) == 3, F.lit(False))
    towns = spark.range(900).select(
        F.concat(F.lit("Firm "), F.col("id")).alias("company"), F.concat(F.lit("Town "), F.col("id") % 3).alias("location"),
        F.concat(F.lit("Trade "), F.col("id") % 3).alias("industry"), F.lit(5).alias("total_laid_off"), F.lit("0.1").alias("percentage_laid_off"),
        F.lit(None).cast("date").alias("date"), F.concat(F.lit("Stage "), F.col("id") % 3).alias("stage"), F.lit("Land").alias("country"), F.lit(1.0).alias("funds_raised_millions"))
    clean = layoffs.drop_unreported(layoffs.standardized_unique(raw)).unionByName(towns).select("*", F.col("industry").alias("truth"))
    given = clean.withColumn("industry", F.when(~blanked, F.col("industry"))).checkpoint()
    got = layoffs_predicted.predict_missing(given.drop("truth")).where("predicted").join(
        given.where(blanked).select(fold.alias("fold"), "truth").groupBy("fold").agg(F.collect_set("truth").alias("had")), fold_spacing_case("company") == F.col("fold"))
    n, right = got.agg(F.count("*"), F.count_if(F.array_contains("had", F.col("industry")))).first()
    assert n >= 30 and right >= 0.7 * n


def test_spellings_of_a_known_company(spark):
    row = lambda company, industry: (company, "x", industry, 1, "1", None, "s", "c", None)
    clean = spark.createDataFrame([row("Acme", "Food")] * 5 + [row("Bolt", "Food"), row("Bolt", "Data"), row("ACME", None), row(" bolt", ""), row(None, None)], LAYOFFS_SCHEMA)
    got = {r.company: r for r in layoffs_predicted.predict_missing(clean).where("company in ('ACME', ' bolt') or company is null").collect()}
    assert got["ACME"].industry == "Food" and got["ACME"].predicted and got["ACME"].confidence == pytest.approx((5 + 0.5) / 6)
    assert (got[" bolt"].industry, got[" bolt"].predicted, got[None].predicted) == ("", False, False)
    assert layoffs_predicted.predict_missing(clean.limit(0)).isEmpty()


def test_raw_rows_give_the_same_industries(spark, odd_dir):
    raw = layoffs.load_layoffs(spark, odd_dir)
    filled = layoffs.fill_industry(layoffs.standardized_unique(raw)).checkpoint()
    got = layoffs_analytics.fill_industry_by_company(filled, donors=layoffs.standardize_layoffs(raw))
    assert_same_bag(rows_of(got), rows_of(layoffs_analytics.fill_industry_by_company(filled)))


def test_each_weight_counts_once(spark, monkeypatch):
    # However many weights are sent to all tasks, none is lost or added twice.
    train = [("Food", ["a", "b", "b"]), ("Data", ["a", "c"]), ("Data", ["c", "d"]), ("Food", ["b"])]
    model = bayes.fit_token_bayes(spark.createDataFrame(train, "label string, tokens array<string>"), "label", "tokens", 0.5)
    rows = spark.createDataFrame([(["a", "b"],), (["c", "c", "x"],), ([],)], "tokens array<string>")
    found = []
    for common in (1, 3, 1000):
        monkeypatch.setattr(bayes, "COMMON", common)
        found.append([r.p for r in bayes.predict_token_bayes(model, rows, "tokens", "guess", "p").orderBy(F.size("tokens")).collect()])
    assert found[0] == pytest.approx(found[1]) and found[0] == pytest.approx(found[2])


def made_up_series(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "t int, laid_off double").select(
        F.add_months(F.lit("2020-01-01").cast("date"), F.col("t")).alias("month"), "t", "laid_off")


def test_each_origin_equals_a_fit_made_anew(spark):
    values = np.random.default_rng(5).gamma(2, 40_000, 30).round()
    got = {(r.origin, r.horizon): r for r in layoffs_backtest.rolling_forecasts(made_up_series(spark, values)).collect()}
    assert set(got) == {(o, h) for o in range(29) for h in range(1, 7) if o + h < 30}
    for (o, h), r in got.items():
        seen, forecast = values[:o + 1], values[o]
        if h <= len(seen) - 8:
            x = np.array([[1, t, *seen[t - 2:t + 1][::-1]] for t in range(2, len(seen))])
            forecast = max(0, x[-1] @ np.linalg.lstsq(x[:len(x) - h], seen[2 + h:], rcond=None)[0])
        assert r.forecast == pytest.approx(forecast, rel=1e-5, abs=1e-2) and (r.last_value, r.actual) == (values[o], values[o + h])
    for o in (12, 20):
        ahead = {r.horizon: r.forecast for r in layoffs_models.forecast_months(made_up_series(spark, values[:o + 1])).collect()}
        assert all(got[o, h].forecast == pytest.approx(ahead[h], rel=1e-5, abs=1e-2) for h in range(1, 7))


def test_errors_have_six_rows(spark, odd_dir):
    rows = {r.horizon: r for r in layoffs_backtest.layoffs_forecast_backtest(spark, odd_dir).collect()}
    months = layoffs_models.month_series(layoffs.cleaned_unfilled(spark, odd_dir)).count()
    assert {h: r.n_forecasts for h, r in rows.items()} == {h: max(0, months - h) for h in range(1, 7)}
    none = layoffs_backtest.forecast_errors(layoffs_backtest.rolling_forecasts(made_up_series(spark, [])))
    assert [tuple(r) for r in none.orderBy("horizon").collect()] == [(h, 0, None, None) for h in range(1, 7)]
