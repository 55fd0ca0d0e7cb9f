"""Industries that no peer row can give, predicted where the prediction is sure enough.

A company that is known under another spelling takes the industry it has there most often. How far that can
be trusted follows from how well the rows of a company agree in general. For a company without any known
industry, a naive Bayes model judges by place, stage, funds and the words of the name. Such models are far
too sure of themselves, so their confidence is replaced by the share of right answers that it had on
companies that the model never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import fold_spacing_case, is_missing
from tableprep.operators.bayes import TokenBayes
from tableprep.plans.layoffs import drop_unreported, fill_industry, load_layoffs, standardize_layoffs, standardized_unique
from tableprep.plans.layoffs_analytics import fill_industry_by_company
from tableprep.plans.layoffs_models import fit_industry_model, predict_industry
from tableprep.schemas import LAYOFF_COLUMNS
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

SURE = 0.8
HELD_OUT = 10  # one in so many companies is kept from the model, to measure it
BINS = 20
PULL = 10  # how many held-out companies an interval's share needs to count half


def known_companies(known: DataFrame) -> DataFrame:
    """(company_fold, likeliest, trust) of each company with a known industry, whatever its spelling.

    ``trust`` is the share of its most frequent industry, with one more row that agrees as often as two
    rows of a company do on average. Repeated rows are counted before any company is put together.
    """
    counts = known.where(F.col("company_fold") != "").groupBy("company_fold", "industry").agg(F.count("*").alias("n"))
    by_company = counts.groupBy("company_fold").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") * (F.col("n") - 1)).alias("agreeing"), F.max(F.struct("n", "industry")).alias("top"))
    pairs = F.col("rows") * (F.col("rows") - 1)
    agreement = by_company.agg(F.coalesce(F.avg(F.when(pairs > 0, F.col("agreeing") / pairs)), F.lit(0.5))).scalar()
    return by_company.select("company_fold", F.col("top.industry").alias("likeliest"), ((F.col("top.n") + agreement) / (F.col("rows") + 1)).alias("trust"))


def confidence_bin(confidence: Column) -> Column:
    return F.least(F.floor(confidence * BINS), F.lit(BINS - 1)).cast("int")


def predict_unknown(known: DataFrame, unknown: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``unknown``, one row of each held-out company), both with a prediction by a model of all other companies.

    All are judged together, as the weights of the model are many more than the rows. No company to judge is in the
    model, so the weights of whole company names can't matter, except that of rows without a name.
    """
    held_out = (F.col("company_fold") != "") & (F.pmod(F.xxhash64("company_fold"), F.lit(HELD_OUT)) == 0)
    one_each = known.where(held_out).groupBy("company_fold").agg(F.min(F.struct(*LAYOFF_COLUMNS)).alias("row")).select("row.*")
    model = fit_industry_model(known.where(~held_out))
    useful = ~F.startswith("token", F.lit("company=")) | (F.col("token") == "company=")
    rows = unknown.withColumn("__judge", F.lit(False)).unionByName(one_each.withColumn("__judge", F.lit(True))).checkpoint()
    judged = predict_industry(TokenBayes(model.weights.where(useful), model.labels), rows).checkpoint()
    return judged.where("not __judge"), judged.where("__judge")


def right_answers(held_out: DataFrame) -> Column:
    """The share of right answers at a prediction's confidence, over held-out companies that count once each.

    A few dozen counts come to the driver. An interval with few companies is drawn to the overall share.
    """
    judged = held_out.groupBy(confidence_bin(F.col("confidence")).alias("bin")).agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted_industry") == F.col("industry")).alias("right")).collect()
    overall = sum(r.right for r in judged) / max(sum(r.n for r in judged), 1)
    share = {r.bin: (r.right + PULL * overall) / (r.n + PULL) for r in judged}
    return F.array(*[F.lit(float(share.get(b, overall))) for b in range(BINS)])[confidence_bin(F.col("confidence"))]


def predict_missing(clean: DataFrame, sure: float = SURE) -> DataFrame:
    """``clean`` with the columns ``predicted`` and ``confidence``, and a predicted industry where it is at least ``sure``.

    Every row stays, in all other columns as it was. ``clean`` is read several times and should be a stored table.
    """
    rows = clean.withColumn("company_fold", F.coalesce(fold_spacing_case("company"), F.lit("")))
    missing = is_missing("industry")
    known = rows.where(~missing)
    lacking = rows.where(missing).join(known_companies(known), "company_fold", "left").checkpoint()
    spelled, unknown = lacking.where("likeliest is not null"), lacking.where("likeliest is null").select(*LAYOFF_COLUMNS)
    out = [(rows.where(~missing), F.lit(None).cast("string"), F.lit(None).cast("double")), (spelled, F.col("likeliest"), F.col("trust"))]
    if unknown.isEmpty() or known.isEmpty():
        out.append((unknown, F.lit(None).cast("string"), F.lit(None).cast("double")))
    else:
        predicted, held_out = predict_unknown(known, unknown)
        out.append((predicted, F.col("predicted_industry"), right_answers(held_out)))
    parts = []
    for part, industry, confidence in out:
        taken = F.coalesce(confidence >= sure, F.lit(False))
        parts.append(part.select(*[F.when(taken, industry).otherwise(F.col(c)).alias(c) if c == "industry" else F.col(c) for c in LAYOFF_COLUMNS],
                                 taken.alias("predicted"), F.when(taken, confidence).alias("confidence")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def industry_fill_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned layoffs after both peer fills, with sure predictions for the industries still missing."""
    run = new_run_dir(spark, "industry_fill_predicted")
    raw = load_layoffs(spark, source_dir)
    donors = standardize_layoffs(raw)
    filled = fill_industry_by_company(fill_industry(standardized_unique(raw), donors=donors), donors)
    return predict_missing(write_table(drop_unreported(filled).select(*LAYOFF_COLUMNS), f"{run}/filled"))
