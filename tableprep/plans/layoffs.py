"""Layoffs cleaning job and the eight reports that read the cleaned staging table.

Cleaning, in order:
  1. trim leading and trailing spaces from every text column;
  2. keep one row of each set of rows equal in all nine columns (NULLs equal);
  3. respell the location 'Dusseldorf' (any case) as 'Düsseldorf';
  4. label every industry starting with 'Crypto' (any case) as 'Crypto';
  5. respell the country 'United States.' (any case) as 'United States';
  6. fill a NULL or blank industry from the smallest industry of rows with the same company
     and location;
  7. drop rows that have neither a headcount (NULL or 0) nor a percentage (NULL or blank).

Deduplication runs before standardisation, so rows that only become equal in steps 3-6 are
all kept. Reports take the cleaned DataFrame; each ``(spark, source_dir)`` function reads the
raw table from ``source_dir`` and runs one job end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.formats import format_count, format_currency, format_percent, month_name
from tableprep.functions.text import is_missing
from tableprep.operators.clean import (
    canonicalize_prefix, deduplicate, drop_all_missing, fill_from_peers, filter_reported,
    replace_text, trim_strings,
)
from tableprep.operators.rank import ties_at_group_max, top_k
from tableprep.operators.reshape import to_rows
from tableprep.schemas import LAYOFF_COLUMNS, LAYOFFS_SCHEMA
from tableprep.session import new_run_dir
from tableprep.sources.tables import read_table, register_view, stage_copy, write_table

# Spelling fixes applied by the cleaning job (old text, new text). The new location is the
# composed form of u-umlaut (U+00FC).
LOCATION_FIXES = [("Dusseldorf", "Düsseldorf")]
COUNTRY_FIXES = [("United States.", "United States")]
# Industry labels: a value starting with the prefix becomes the label.
INDUSTRY_PREFIX_LABELS = {"Crypto": "Crypto"}

PEER_KEYS = ["company", "location"]
MEASURES_REQUIRED = ["total_laid_off", "percentage_laid_off"]
TOP_K = 5


def load_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ``layoffs`` table, read with its declared nine-column schema."""
    return read_table(spark, source_dir, "layoffs", LAYOFFS_SCHEMA)


def respell(df: DataFrame) -> DataFrame:
    """Steps 3-5: location, industry and country spelling rules (no trimming)."""
    df = replace_text(df, "location", LOCATION_FIXES)
    df = canonicalize_prefix(df, "industry", INDUSTRY_PREFIX_LABELS)
    return replace_text(df, "country", COUNTRY_FIXES)


def standardize_layoffs(raw: DataFrame) -> DataFrame:
    """Steps 1, 3, 4 and 5 on every row: trim and respell, one output row per input row."""
    return respell(trim_strings(raw))


def standardized_unique(raw: DataFrame) -> DataFrame:
    """Steps 1-5: trimmed, deduplicated and respelled rows."""
    return respell(deduplicate(trim_strings(raw)))


def fill_industry(staged: DataFrame, flag: str | None = None, donors: DataFrame | None = None) -> DataFrame:
    """Step 6: fill missing industries from peers with the same company and location.

    ``donors`` may be the standardised rows before deduplication: repeats do not change the
    smallest industry, and only three of their columns are then read and shuffled.
    """
    return fill_from_peers(staged, "industry", PEER_KEYS, donors, flag)


def drop_unreported(df: DataFrame) -> DataFrame:
    """Step 7: drop rows with neither a headcount nor a percentage."""
    return drop_all_missing(df, MEASURES_REQUIRED)


def clean_layoffs(raw: DataFrame) -> DataFrame:
    """Steps 1-7: the cleaned staging rows, nine columns, as a lazy plan."""
    filled = fill_industry(standardized_unique(raw), donors=standardize_layoffs(raw))
    return drop_unreported(filled).select(*LAYOFF_COLUMNS)


def missing_text_audit(staged: DataFrame) -> DataFrame:
    """Rows with a missing company or industry before (steps 1-5) and after the peer fill.

    One pass: the fill marks the rows it changed, so both stages come from one aggregate.
    """
    filled = fill_industry(staged, flag="__filled")
    return missing_text_counts(filled, "__filled")


def missing_text_counts(filled: DataFrame, flag: str) -> DataFrame:
    company_missing = is_missing("company")
    industry_missing = is_missing("industry")
    counts = filled.agg(
        F.count_if(company_missing).alias("company"),
        F.count_if(industry_missing | F.col(flag)).alias("industry_before"),
        F.count_if(industry_missing).alias("industry_after"),
    )
    return to_rows(counts, [
        ("before", "company", F.col("company")),
        ("before", "industry", F.col("industry_before")),
        ("after", "company", F.col("company")),
        ("after", "industry", F.col("industry_after")),
    ], ["stage", "column_name", "n_rows"])


# --- reports over the cleaned table -------------------------------------------------------

def _company_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("company").agg(
        F.count("company").alias("rounds"),
        F.sum("total_laid_off").alias("ttl_laid_off"),
        F.sum("funds_raised_millions").alias("ttl_funds"),
    )


def top_company_totals(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k companies with most layoffs: NULL totals last, ties by company (NULL first)."""
    order = [F.col("ttl_laid_off").desc_nulls_last(), F.col("company").asc_nulls_first()]
    return top_k(_company_totals(clean), order, k)


def rank_top_companies(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_company_totals(clean, k).select("company", "ttl_laid_off")


def rank_top_companies_funds(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top companies with their funds summed per round (a figure repeated per round adds up)."""
    return top_company_totals(clean, k).select(
        "company", "ttl_laid_off", format_currency("ttl_funds").alias("total_funds_raised_millions"))


def total_top_companies_funds(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row: the combined funds of the top companies, as a dollar figure."""
    return top_company_totals(clean, k).agg(
        format_currency(F.sum("ttl_funds")).alias("ttl_funds_millions"))


def rank_top_companies_rounds(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top companies with their rounds (rows with a company, so the NULL company has 0)."""
    return top_company_totals(clean, k).select(
        "company",
        F.col("rounds").alias("layoff_roundsRaw"),
        format_count("ttl_laid_off").alias("ttl_laid_off"),
        format_currency("ttl_funds").alias("ttl_funds_millions"),
    )


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("Yr", F.year("date")).withColumn("Mnth", F.month("date"))


def find_peak_month(clean: DataFrame) -> DataFrame:
    """The dated month with the most layoffs: one row (Yr, Mnth, TtlLayoffs), none if undated."""
    monthly = (_with_year_month(clean.where(F.col("date").isNotNull()))
               .groupBy("Yr", "Mnth").agg(F.sum("total_laid_off").alias("TtlLayoffs")))
    order = [F.col("TtlLayoffs").desc_nulls_last(), F.col("Yr").asc(), F.col("Mnth").asc()]
    return top_k(monthly, order, 1)


def breakdown_peak_month(clean: DataFrame) -> DataFrame:
    """Each company's share of the peak month's reported layoffs and funds, largest first.

    The peak is chosen among reported rows with the undated rows as a group of their own; if
    that group wins, the report is empty. Only the rows of the peak month are then summed by
    company, so what is shuffled follows that month. The peak is one row, so joining it and
    the month's totals is a broadcast of a proven single row.
    """
    reported = _with_year_month(filter_reported(clean, "total_laid_off"))
    monthly = reported.groupBy("Yr", "Mnth").agg(F.sum("total_laid_off").alias("__total"))
    order = [F.col("__total").desc_nulls_last(), F.col("Yr").asc_nulls_first(), F.col("Mnth").asc_nulls_first()]
    peak = top_k(monthly, order, 1).select("Yr", "Mnth")
    in_peak = reported.join(F.broadcast(peak), ["Yr", "Mnth"], "inner").groupBy("Yr", "Mnth", "company").agg(
        F.sum("total_laid_off").alias("C"), F.sum("funds_raised_millions").alias("CF"))
    totals = in_peak.groupBy("Yr", "Mnth").agg(F.sum("C").alias("T"), F.sum("CF").alias("TF"))
    joined = in_peak.join(F.broadcast(totals), ["Yr", "Mnth"], "inner")
    return joined.orderBy(F.col("C").desc_nulls_last(), F.col("company").asc_nulls_first()).select(
        F.col("Yr").alias("Year"),
        month_name(F.make_date("Yr", "Mnth", F.lit(1))).alias("Month"),
        "company",
        format_count("C").alias("CompanyLayoffs"),
        format_count("T").alias("TotalLayoffs"),
        format_percent(_share(F.col("C"), F.col("T"))).alias("PrcntLaidOff"),
        format_currency("CF").alias("CompanyFundsRaised_millions"),
        format_currency("TF").alias("TotalFundsRaised_millions"),
        format_percent(_share(F.col("CF"), F.col("TF"))).alias("PrcntFundsRaised"),
    )


def _share(part, whole):
    """part / whole * 100 as a double; NULL when either is NULL or the whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole * 100)


def total_by_industry(clean: DataFrame) -> DataFrame:
    """Every industry (NULL and '' included) by reported layoffs, largest first."""
    sums = filter_reported(clean, "total_laid_off").groupBy("industry").agg(
        F.sum("total_laid_off").alias("__sum"))
    return sums.orderBy(F.col("__sum").desc_nulls_last(), F.col("industry").asc_nulls_first()).select(
        "industry", format_count("__sum").alias("ttl_laid_off"))


def lead_sites_by_industry(clean: DataFrame) -> DataFrame:
    """For each non-NULL industry, every (company, location, country) site tied for the most
    reported layoffs, beside the industry total, by industry."""
    sites = (filter_reported(clean, "total_laid_off")
             .groupBy("industry", "company", "location", "country")
             .agg(F.sum("total_laid_off").alias("site_sum"))
             .where(F.col("industry").isNotNull()))
    leaders = ties_at_group_max(sites, ["industry"], "site_sum", total="industry_sum")
    return leaders.orderBy("industry", F.col("company").asc_nulls_first(), F.col("location").asc_nulls_first(),
                           F.col("country").asc_nulls_first()).select(
        "industry", "company", "location", "country",
        format_count("site_sum").alias("Company_Layoffs"),
        format_count("industry_sum").alias("Industry_Layoffs"),
    )


# --- jobs: (spark, source_dir) -> DataFrame ---------------------------------------------

def layoffs_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole cleaning job.

    Reads the raw table with its declared schema, snapshots it as a staging copy (the raw
    table is never touched), cleans the copy, writes the result as table ``layoffs_staging``
    in a fresh run folder, registers it as the view ``layoffs_staging`` for the reports, and
    writes the missing-company and missing-industry audit before and after the peer fill as
    table ``missing_text_audit``. Returns the written staging table.
    """
    run = new_run_dir(spark, "layoffs_clean")
    raw = load_layoffs(spark, source_dir)
    copy = stage_copy(raw, f"{run}/layoffs_copy")
    filled = fill_industry(standardized_unique(copy), flag="__filled", donors=standardize_layoffs(copy))
    filled = write_table(filled, f"{run}/layoffs_filled")
    write_table(missing_text_counts(filled, "__filled"), f"{run}/missing_text_audit")
    staging = write_table(drop_unreported(filled).select(*LAYOFF_COLUMNS), f"{run}/layoffs_staging")
    return register_view(staging, "layoffs_staging")


def layoffs_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim and respell every raw row, without dedup, fill or drop."""
    return standardize_layoffs(load_layoffs(spark, source_dir))


def layoffs_fill_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps 1-6: fill missing industries from company-and-location peers, keeping every row."""
    raw = load_layoffs(spark, source_dir)
    return fill_industry(standardized_unique(raw), donors=standardize_layoffs(raw)).select(*LAYOFF_COLUMNS)


def layoffs_drop_unreported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step 7 alone on the raw rows: drop rounds with neither headcount nor percentage."""
    return drop_unreported(load_layoffs(spark, source_dir))


def layoffs_missing_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: rows with missing company or industry before and after the peer fill."""
    return missing_text_audit(standardized_unique(load_layoffs(spark, source_dir)))


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_layoffs(load_layoffs(spark, source_dir))


def cleaned_unfilled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned rows without the industry fill, for reports that do not use the industry.

    The fill changes no other column and no row count, and without it the raw table is read once.
    """
    return drop_unreported(standardized_unique(load_layoffs(spark, source_dir)))


def top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five companies with most employees laid off."""
    return rank_top_companies(cleaned_unfilled(spark, source_dir))


def top_companies_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top five companies with the funds they raised."""
    return rank_top_companies_funds(cleaned_unfilled(spark, source_dir))


def top_companies_funds_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined funds raised by the top five companies."""
    return total_top_companies_funds(cleaned_unfilled(spark, source_dir))


def top_companies_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top five companies with their number of rounds and formatted totals."""
    return rank_top_companies_rounds(cleaned_unfilled(spark, source_dir))


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar month with the most employees laid off."""
    return find_peak_month(cleaned_unfilled(spark, source_dir))


def peak_month_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's layoffs and funds in the peak month with its shares.

    Saves the report as table ``peak_month_breakdown`` in a fresh run folder and returns that
    table, largest company first.
    """
    run = new_run_dir(spark, "peak_month_breakdown")
    saved = write_table(breakdown_peak_month(cleaned_unfilled(spark, source_dir)), f"{run}/peak_month_breakdown")
    layoffs = F.replace("CompanyLayoffs", F.lit(","), F.lit("")).cast("long")
    return saved.orderBy(layoffs.desc(), F.col("company").asc_nulls_first())


def industry_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees laid off per industry over reported rounds, largest first."""
    return total_by_industry(cleaned(spark, source_dir))


def industry_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading company site of each industry beside the industry total."""
    return lead_sites_by_industry(cleaned(spark, source_dir))
