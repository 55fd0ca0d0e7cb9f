"""Incremental layoff reports: merge the report feed into the cleaned staging table.

The feed redelivers reports (rows sharing a feed_id are identical copies). A merge adds one
row per feed_id to the rounds and cleans the companies that it touches again, so a feed round
equal to an existing round is kept once and feed rows can give or receive an industry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.text import trim_spaces
from tableprep.operators.clean import deduplicate, trim_strings
from tableprep.plans.layoffs import drop_unreported, fill_industry, load_layoffs, respell
from tableprep.schemas import LAYOFF_COLUMNS, LAYOFF_FEED_SCHEMA
from tableprep.session import new_run_dir
from tableprep.sources.buckets import BucketedTables
from tableprep.sources.tables import read_table, register_view


def load_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The layoff report feed, read with its declared eleven-column schema."""
    return read_table(spark, source_dir, "layoff_feed", LAYOFF_FEED_SCHEMA)


def unique_reports(feed: DataFrame) -> DataFrame:
    """One row per feed_id (copies of a report are identical, so any one will do)."""
    return deduplicate(feed, ["feed_id"])


def clean_unique(unique: DataFrame) -> DataFrame:
    """Cleaning from its third step on, for rows that are trimmed and unique already. Further columns stay."""
    return drop_unreported(fill_industry(respell(unique)))


def layoffs_feed_merge(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge the feed into ``layoffs_staging`` without double counting.

    A round's repeats and the peers that can give it an industry have its company. So the tables are kept
    in buckets of the company, and new reports lead to new content for their companies' buckets only.
    The first run with a ``run_dir`` takes in the raw rounds; later ones take in reports that are new in
    the feed. The merged feed ids are recorded with each merge, and a merge that stopped is done again
    from its start, so no report counts twice. Registers the view ``layoffs_staging``.
    """
    tables = BucketedTables(spark, f"{new_run_dir(spark, 'layoffs_feed_merge', run_dir)}/layoffs", "company")
    tables.merge(trim_strings(unique_reports(load_feed(spark, source_dir))), "feed_id", tables.unique, {"layoffs_staging": clean_unique},
                 start=trim_strings(load_layoffs(spark, source_dir)))
    return register_view(tables.read("layoffs_staging"), "layoffs_staging")


BURST_GAP_DAYS = 14


def company_bursts(feed: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Per company, runs of reports whose consecutive layoff dates are at most ``gap_days`` apart.

    Reports are first reduced to one row per (company, date), so the ordered window over a
    company sees at most one row per calendar day, however many reports a hot company has.
    """
    company = trim_spaces("company")
    days = (unique_reports(feed).withColumn("company", company)
            .where(F.col("company").isNotNull() & (F.col("company") != "") & F.col("date").isNotNull())
            .groupBy("company", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_laid_off").alias("t")))
    w = Window.partitionBy("company").orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(w)) > gap_days, F.lit(True)).cast("int")
    numbered = days.withColumn("__burst", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("company", "__burst").agg(
        F.min("date").alias("burst_start"), F.max("date").alias("burst_end"),
        F.sum("n").alias("reports"), F.sum("t").alias("ttl_laid_off")).drop("__burst")


def feed_company_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of each company's layoff reports separated by quiet gaps of more than 14 days."""
    return company_bursts(load_feed(spark, source_dir))


def month_number(c: Column | str) -> Column:
    """Months since year 0."""
    return F.year(c) * 12 + F.month(c) - 1


def month_completion(feed: DataFrame) -> DataFrame:
    """Expected final layoffs of each month, from how earlier months grew with late reports.

    Reports are summed by month and delay first; all later steps work on that table, whose size is
    bounded by the calendar. A month's total is multiplied by the usual growth of every further month
    of delay that the oldest month has seen.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    reports = unique_reports(feed).select(month_number("date").alias("m"), month_number(arrived).alias("a"), "total_laid_off")
    span = reports.agg(F.min("a").alias("s"), F.max("a").alias("t"))
    newest = span.select("t").scalar()
    cells = (reports.where(F.col("total_laid_off").isNotNull() & (F.col("m") <= F.col("a")) & (F.col("m") >= span.select("s").scalar()))
             .groupBy("m", (F.col("a") - F.col("m")).alias("delay")).agg(F.sum("total_laid_off").alias("n"))
             .withColumn("age", newest - F.col("m")))
    # A cell counts towards every delay from its own on, as long as its month is old enough for one more.
    since = F.greatest(F.col("delay") - 1, F.lit(0))
    growth = (cells.select("delay", "n", F.explode(F.when(F.col("age") > since, F.sequence(since, F.col("age") - 1))).alias("d"))
              .groupBy("d").agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")).otherwise(0)).alias("sooner"))
              .select("d", F.when(F.col("sooner") != 0, F.col("later") / F.col("sooner")).otherwise(1.0).alias("g")))
    months = cells.groupBy("m", "age").agg(F.sum("n").alias("reported"))
    oldest = months.agg(F.max("age")).scalar()
    ahead = F.explode_outer(F.when(oldest > F.col("age"), F.sequence(F.col("age"), oldest - 1))).alias("d")
    expected = (months.select("*", ahead).join(growth, "d", "left").groupBy("m", "age", "reported")
                .agg(F.product(F.coalesce("g", F.lit(1.0))).alias("g")).withColumn("expected", F.col("reported") * F.col("g")))
    return expected.select(
        F.floor(F.col("m") / 12).cast("int").alias("Yr"), (F.col("m") % 12 + 1).cast("int").alias("Mnth"), F.col("age").cast("int").alias("age"),
        "reported", "expected", F.when(F.col("expected") != 0, 100 * F.col("reported") / F.col("expected")).alias("completion_pct"))


def feed_month_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's layoffs reported so far, its expected final figure, and how complete it is."""
    return month_completion(load_feed(spark, source_dir))
