"""How soon companies lay off again: a survival estimate that counts spells still open for as long as they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.plans.layoffs import clean_layoffs, load_layoffs
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

HORIZONS = [90, 180, 365]


def repeat_risk(spells: DataFrame) -> DataFrame:
    """Risk of another layoff within each horizon, by stage, from (company, stage, date) rows without repeats.

    A spell lasts from a layoff to the company's next one, at whatever stage, or to the latest date of the
    table, if none follows. The risk is one minus the product, over the days up to the horizon, of the share
    of spells lasting that long that don't end on that day. Rows are reduced to counts by stage and length
    before the running sums, so no window holds more rows than the calendar has days.
    """
    dates = spells.select("company", "date").distinct()
    following = dates.withColumn("next", F.lead("date").over(Window.partitionBy("company").orderBy("date")))
    last = spells.agg(F.max("date")).scalar()
    lasting = spells.join(following, ["company", "date"]).select(
        "stage", F.date_diff(F.coalesce("next", last), "date").alias("days"), F.col("next").isNotNull().alias("ended"))
    by_length = lasting.groupBy("stage", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended"))
    at_risk = F.sum("n").over(Window.partitionBy("stage").orderBy(F.col("days").desc()))
    staying = by_length.withColumn("staying", 1 - F.col("ended") / at_risk)
    risks = [(1 - F.coalesce(F.product(F.when(F.col("days").between(1, n), F.col("staying"))), F.lit(1.0))).alias(f"risk_{n}") for n in HORIZONS]
    return staying.groupBy("stage").agg(F.sum("n").alias("spells"), F.sum("ended").alias("repeated"), *risks)


def layoff_repeat_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a company is to lay off again within 90, 180 and 365 days, by funding stage."""
    named = clean_layoffs(load_layoffs(spark, source_dir)).where("company != '' AND date IS NOT NULL")
    run = new_run_dir(spark, "layoff_repeat_risk")
    return repeat_risk(write_table(named.select("company", "stage", "date").distinct(), f"{run}/spells"))
