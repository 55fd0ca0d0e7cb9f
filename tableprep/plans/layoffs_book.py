"""The reporting run over the cleaned layoffs, the account of what cleaning did, and partial repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import is_missing
from tableprep.operators.clean import deduplicate, trim_strings
from tableprep.operators.reshape import to_rows
from tableprep.plans.layoffs import (
    MEASURES_REQUIRED, breakdown_peak_month, clean_layoffs, fill_industry, find_peak_month, lead_sites_by_industry,
    load_layoffs, rank_top_companies, rank_top_companies_funds, rank_top_companies_rounds, respell, standardize_layoffs,
    top_company_totals, total_by_industry, total_top_companies_funds,
)
from tableprep.schemas import LAYOFF_COLUMNS
from tableprep.session import new_run_dir
from tableprep.sources.csv import write_csv
from tableprep.sources.tables import register_view, write_table

REPORTS = {
    "top_companies": rank_top_companies,
    "top_companies_funds": rank_top_companies_funds,
    "top_companies_funds_total": total_top_companies_funds,
    "top_companies_rounds": rank_top_companies_rounds,
    "peak_month": find_peak_month,
    "peak_month_breakdown": breakdown_peak_month,
    "industry_totals": total_by_industry,
    "industry_leaders": lead_sites_by_industry,
}


def layoffs_report_book(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean the raw layoffs once and save all eight reports from the cleaned table.

    Each report becomes a table and a CSV folder with a header, rows in the report's order. Returns the
    saved rows of all reports, with their values as text.

    A report is computed once for both, and the totals of the few companies that four reports show once for all.
    """
    run = new_run_dir(spark, "layoffs_report_book", run_dir)
    clean = register_view(write_table(clean_layoffs(load_layoffs(spark, source_dir)), f"{run}/layoffs_staging"), "layoffs_staging")
    top = top_company_totals(clean).persist()  # Spark uses these rows in every report whose plan has them
    saved = []
    for name, report in REPORTS.items():
        rows = report(clean).persist()
        table = write_table(rows, f"{run}/{name}")
        write_csv(rows, f"{run}/csv/{name}")
        rows.unpersist()
        saved.append(table.select(F.lit(name).alias("report"), F.array(*[F.col(c).cast("string") for c in table.columns]).alias("cells")))
    top.unpersist()
    return reduce(DataFrame.unionByName, saved)


def changed(before: list[Column], after: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [~x.eqNullSafe(y) for x, y in zip(before, after)])


def cleaning_ledger(raw: DataFrame) -> DataFrame:
    """Rows entering each of the seven cleaning steps, changed by it and removed by it.

    Two aggregates, one over the raw rows and one over the distinct rows taken through steps 3 to 7.
    """
    originals = [F.col(f"raw.{c}") for c in LAYOFF_COLUMNS]
    trimmed = trim_strings(raw.select(*LAYOFF_COLUMNS, F.struct(*LAYOFF_COLUMNS).alias("raw")), [c for c, t in raw.select(*LAYOFF_COLUMNS).dtypes if t == "string"])
    first = trimmed.agg(F.count("*").alias("n"), F.count_if(changed(originals, [F.col(c) for c in LAYOFF_COLUMNS])).alias("trimmed"),
                        F.sum("total_laid_off").alias("laid_off"))
    unique = deduplicate(trim_strings(raw.select(*LAYOFF_COLUMNS)))
    spelled = ["location", "industry", "country"]
    staged = respell(unique.select("*", F.struct(*spelled).alias("old")))
    filled = fill_industry(staged, flag="filled", donors=standardize_layoffs(raw))
    # The fill overwrites only missing industries, which the label rule leaves alone.
    relabelled = ~F.col("filled") & changed([F.col("old.industry")], [F.col("industry")])
    unreported = reduce(lambda a, b: a & b, [is_missing(c, raw.schema[c].dataType) for c in MEASURES_REQUIRED])
    second = filled.agg(
        F.count("*").alias("kept"), F.sum("total_laid_off").alias("kept_laid_off"),
        F.count_if(changed([F.col("old.location")], [F.col("location")])).alias("places"), F.count_if(relabelled).alias("labels"),
        F.count_if(changed([F.col("old.country")], [F.col("country")])).alias("countries"),
        F.count_if("filled").alias("filled"), F.count_if(unreported).alias("unreported"))
    both = first.unionByName(second, allowMissingColumns=True)
    totals = both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in both.columns])
    n, kept, none = F.col("n"), F.col("kept"), F.lit(0).cast("long")
    return to_rows(totals, [
        (1, n, F.col("trimmed"), none, none),
        (2, n, none, n - kept, F.col("laid_off") - F.col("kept_laid_off")),
        (3, kept, F.col("places"), none, none),
        (4, kept, F.col("labels"), none, none),
        (5, kept, F.col("countries"), none, none),
        (6, kept, F.col("filled"), none, none),
        (7, kept, none, F.col("unreported"), none),
    ], ["step", "rows_in", "rows_changed", "rows_removed", "laid_off_removed"])


def layoffs_clean_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each cleaning step changed and removed, in rows and in employees laid off."""
    return cleaning_ledger(load_layoffs(spark, source_dir))


ROUND = ["company", "location", "date"]
DETAILS = [c for c in LAYOFF_COLUMNS if c not in ROUND]


def drop_partial_repeats(clean: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Drop rows that repeat another row of the same company, location and date with fewer details.

    A row casts a shadow for each smaller set of details that some row of its round has: its own values in
    those details and nothing else. A row equal to a shadow is a partial repeat. There are at most 64 such
    sets, so rows of a round are never compared in pairs.

    Few rounds have rows with different sets. One join marks their rows with the sets, and the result is
    written, so that only marked rows are shuffled again to meet the shadows.
    """
    def value(c: str) -> Column:
        blank = F.col(c) == (0 if c == "total_laid_off" else "")
        return F.col(c) if c == "funds_raised_millions" else F.when(~blank, F.col(c))

    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ROUND]) & (F.col("company") != "") & (F.col("location") != "")
    has = reduce(lambda a, b: a + b, [value(c).isNotNull().cast("int") * 2**i for i, c in enumerate(DETAILS)])
    # Rounds whose hashes are equal only lead to more shadows. Rows without a round are spread by their content.
    rows = clean.withColumn("round", F.when(present, F.xxhash64(*ROUND)).otherwise(F.xxhash64(*clean.columns)))
    # Bit i of a round's number says whether one of its rows has the details i.
    held = rows.where(present).groupBy("round").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), has)).alias("held"))
    sets = held.where(F.bit_count("held") > 1).select("round", F.filter(F.sequence(F.lit(0), F.lit(63)), lambda s: F.getbit("held", s) == 1).alias("sets"))
    run = new_run_dir(clean.sparkSession, "drop_partial_repeats", run_dir)
    marked = write_table(rows.join(sets, "round", "left").drop("round"), f"{run}/marked_rounds")
    mixed = marked.where(F.col("sets").isNotNull())
    smaller = F.filter("sets", lambda s: (s != has) & (s.bitwiseAND(has) == s))
    shadows = mixed.where(present).withColumn("part", F.explode(smaller)).select(*ROUND, *[value(c).alias(c) for c in DETAILS], "part").select(
        *[F.col(c).alias(f"s_{c}") for c in ROUND],
        *[F.when(F.col("part").bitwiseAND(F.lit(2**i)) != 0, F.col(c)).alias(f"s_{c}") for i, c in enumerate(DETAILS)]).distinct()
    same = [F.col(c) == F.col(f"s_{c}") for c in ROUND] + [value(c).eqNullSafe(F.col(f"s_{c}")) for c in DETAILS]
    whole = mixed.join(shadows, reduce(lambda a, b: a & b, same), "left_anti")
    return marked.where(F.col("sets").isNull()).unionByName(whole).select(*clean.columns)


def layoffs_without_partials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned layoffs without rounds that were reported again with fewer details.

    The cleaned rows are written once, as the search reads them twice.
    """
    run = new_run_dir(spark, "layoffs_without_partials")
    return drop_partial_repeats(write_table(clean_layoffs(load_layoffs(spark, source_dir)), f"{run}/layoffs_staging"), run)
