"""Models over the layoff rounds: industry prediction and the monthly layoff forecast.

Industry prediction describes each round by tokens (company, company words, place, stage and
a funds bucket) and fits a multinomial naive Bayes model as tables: token counts per industry
are one distributed aggregation, and prediction joins a round's tokens to them, so the model
grows with the vocabulary without any per-industry vector of fixed width.

The forecast works on the monthly series, an aggregate whose size is bounded by the calendar.
Lagged values come from joins on the month index rather than an unpartitioned window, and
each horizon h gets its own least-squares model of y[t+h] on (t, y[t], y[t-1], y[t-2]) (the
direct multi-step strategy), so a forecast never feeds on another forecast.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import fold_spacing_case, is_missing
from tableprep.operators.bayes import TokenBayes, fit_token_bayes, predict_token_bayes
from tableprep.plans.layoffs import LAYOFF_COLUMNS, cleaned_unfilled, fill_industry, load_layoffs, standardized_unique
from tableprep.session import work_root

# Additive smoothing per token. A pseudo-count of 1 over a vocabulary of many company names
# would outweigh the real token counts of smaller industries and pull rounds to the largest.
SMOOTHING = 0.01
HORIZON = 6
LAGS = 3
# Two-sided 95% normal quantile for the forecast band.
BAND_Z = 1.96


# --- industry prediction ---------------------------------------------------------------------

def round_tokens() -> Column:
    """Tokens describing a round: company fold and its words, location, country, stage, funds.

    Funds become a power-of-two bucket of millions raised ('funds=none' when unknown).
    """
    company = fold_spacing_case("company")
    funds = F.col("funds_raised_millions")
    bucket = F.when(funds.isNull() | (funds <= 0), F.lit("none")).otherwise(
        F.floor(F.log2(funds + 1)).cast("string"))
    singles = F.array(
        F.concat(F.lit("company="), company),
        F.concat(F.lit("location="), F.lower("location")),
        F.concat(F.lit("country="), F.lower("country")),
        F.concat(F.lit("stage="), F.lower("stage")),
        F.concat(F.lit("funds="), bucket),
    )
    words = F.transform(F.split(F.coalesce(company, F.lit("")), " "), lambda w: F.concat(F.lit("word="), w))
    return F.concat(F.filter(singles, lambda t: t.isNotNull()), F.filter(words, lambda t: t != "word="))


def fit_industry_model(known: DataFrame) -> TokenBayes:
    """Naive Bayes over round tokens, fitted on rounds with a known industry."""
    return fit_token_bayes(known.withColumn("tokens", round_tokens()), "industry", "tokens", SMOOTHING)


def predict_industry(model: TokenBayes, rounds: DataFrame) -> DataFrame:
    """``rounds`` plus predicted_industry and its posterior probability (confidence)."""
    scored = predict_token_bayes(model, rounds.withColumn("tokens", round_tokens()), "tokens",
                                 "predicted_industry", "confidence")
    return scored.select(*rounds.columns, "predicted_industry", "confidence")


def industry_gaps(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rounds still lacking an industry after the peer fill, rounds with one)."""
    filled = fill_industry(standardized_unique(raw)).select(*LAYOFF_COLUMNS)
    missing = is_missing("industry")
    return filled.where(missing), filled.where(~missing)


def industry_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounds lacking an industry after the peer fill, with a predicted industry and confidence."""
    work_root(spark)
    lacking, known = industry_gaps(load_layoffs(spark, source_dir))
    # The rounds to score are few; checkpointing them saves re-running the cleaning for each
    # pass of the scoring.
    return predict_industry(fit_industry_model(known), lacking.checkpoint())


# --- monthly forecast ------------------------------------------------------------------------

def month_series(clean: DataFrame) -> DataFrame:
    """(month, t, laid_off): every calendar month from the first to the last dated round.

    Months without a reported headcount count 0; t numbers the months from 0.
    """
    dated = clean.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    totals = dated.groupBy("month").agg(F.coalesce(F.sum("total_laid_off"), F.lit(0)).alias("laid_off"))
    span = totals.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select("first", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    calendar = calendar.select("month", F.months_between("month", "first").cast("int").alias("t"))
    return (calendar.join(totals, "month", "left")
            .select("month", "t", F.coalesce("laid_off", F.lit(0)).cast("double").alias("laid_off")))


def lagged(series: DataFrame, lags: int = LAGS) -> DataFrame:
    """(t, month, y0 .. y{lags-1}): y0 is month t's total, yk the total k months earlier."""
    out = series.select("t", "month", F.col("laid_off").alias("y0"))
    for k in range(1, lags):
        out = out.join(series.select((F.col("t") + k).alias("t"), F.col("laid_off").alias(f"y{k}")), "t")
    return out


def _per_horizon(features: list[str], horizon: int) -> Column:
    """Block design vector: for each step h, an intercept and the features, zero off step h."""
    parts = []
    for h in range(1, horizon + 1):
        on = F.col("horizon") == h
        parts.append(on.cast("double"))
        parts += [F.when(on, F.col(f).cast("double")).otherwise(0.0) for f in features]
    return array_to_vector(F.array(*parts))


def forecast_months(series: DataFrame, horizon: int = HORIZON, lags: int = LAGS) -> DataFrame:
    """(month, horizon, forecast, lower, upper) for the ``horizon`` months after the series.

    The model for step h is an ordinary least-squares fit of y[t+h] on t and the ``lags``
    latest totals, over every month that has them all; lower and upper are the forecast
    plus or minus 1.96 times that fit's training RMSE. Values are clipped at 0 (layoffs are
    never negative). All steps are fitted at once as one block-diagonal least-squares problem,
    which gives each step exactly its own coefficients. Steps with too few usable months for
    their parameters carry the last total forward with a NULL band. The series (one row per
    month) is checkpointed once so the fit does not recompute it.
    """
    series = series.checkpoint()
    months = series.count()
    features = ["t"] + [f"y{k}" for k in range(lags)]
    fitted_steps = max(0, min(horizon, months - lags - len(features) - 1))
    rows = lagged(series, lags)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    last = rows.orderBy(F.col("t").desc()).limit(1).select("*", steps)
    at = last.select(F.add_months("month", F.col("horizon")).alias("month"), "horizon", "y0",
                     _per_horizon(features, fitted_steps).alias("features"))
    if fitted_steps == 0:
        newest = series.orderBy(F.col("t").desc()).limit(1).select("*", steps)
        at = newest.select(F.add_months("month", F.col("horizon")).alias("month"), "horizon", F.col("laid_off").alias("y0"))
        raw = at.select("month", "horizon", F.col("y0").alias("raw"), F.lit(None).cast("double").alias("rmse"))
    else:
        target = series.select(F.col("t").alias("target_t"), F.col("laid_off").alias("target"))
        train = (rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(fitted_steps))).alias("horizon"))
                 .join(target, F.col("t") + F.col("horizon") == F.col("target_t"))
                 .select("horizon", "target", _per_horizon(features, fitted_steps).alias("features")))
        model = LinearRegression(featuresCol="features", labelCol="target", solver="normal",
                                 regParam=0.0, fitIntercept=False, standardization=False).fit(train)
        rmse = (model.transform(train).groupBy("horizon")
                .agg(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2)).alias("rmse")))
        fitted = F.col("horizon") <= fitted_steps
        raw = (model.transform(at).join(rmse, "horizon", "left")
               .select("month", "horizon", F.when(fitted, F.col("prediction")).otherwise(F.col("y0")).alias("raw"),
                       "rmse"))
    band = F.col("rmse").isNotNull()
    return raw.select(
        "month", "horizon",
        F.greatest(F.col("raw"), F.lit(0.0)).alias("forecast"),
        F.when(band, F.greatest(F.col("raw") - BAND_Z * F.col("rmse"), F.lit(0.0))).alias("lower"),
        F.when(band, F.greatest(F.col("raw") + BAND_Z * F.col("rmse"), F.lit(0.0))).alias("upper"),
    )


def layoffs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total layoffs forecast for the six months after the last dated round, with a 95% band."""
    work_root(spark)
    return forecast_months(month_series(cleaned_unfilled(spark, source_dir)))
