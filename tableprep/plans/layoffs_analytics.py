"""Further layoff analyses over the cleaned table, plus the audits a cleaning job looks at.

Every group-level result is an aggregate (partial per map task, so the hot company that holds
a large share of rows is reduced before any shuffle). Windows only run over aggregated rows
whose count per partition is bounded by a calendar (dates, months) or a small domain
(industries of a month, countries), never over raw rows of one company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tableprep.functions.text import fold_accents_spacing_case, fold_spacing_case, trim_spaces
from tableprep.operators.clean import deduplicate, fill_from_peers, filter_reported, trim_strings
from tableprep.operators.graph import connected_components, edit_distance_one_edges
from tableprep.operators.rank import argmax_per_group, ties_at_group_max, top_k_per_group
from tableprep.operators.reshape import to_rows
from tableprep.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from tableprep.plans.layoffs import (
    LAYOFF_COLUMNS, cleaned, cleaned_unfilled, fill_industry, load_layoffs, standardized_unique,
)
from tableprep.session import new_run_dir, work_root
from tableprep.sources.tables import write_table

AUDIT_COLUMNS = ["company", "location", "industry", "country"]
HEAVY_SHARE = 0.0075
SAMPLE_FRACTION = 0.01
PAIRS_AT_ONCE = 100_000  # peer pairs that one row stands for while they are dealt out


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("Yr", F.year("date")).withColumn("Mnth", F.month("date"))


def _dated(clean: DataFrame) -> DataFrame:
    return _ym(clean.where(F.col("date").isNotNull()))


def monthly_series(clean: DataFrame) -> DataFrame:
    """Rounds, reported rounds, layoffs and funds per dated calendar month."""
    return _dated(clean).groupBy("Yr", "Mnth").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("total_laid_off").isNotNull() & (F.col("total_laid_off") != 0)).alias("reported_rounds"),
        F.sum("total_laid_off").alias("TtlLayoffs"),
        F.sum("funds_raised_millions").alias("funds"),
    )


def peak_month_each_year(clean: DataFrame) -> DataFrame:
    """Per year, the month with the largest sum (NULL sums lowest, ties to the earliest month)."""
    monthly = _dated(clean).groupBy("Yr", "Mnth").agg(F.sum("total_laid_off").alias("TtlLayoffs"))
    return argmax_per_group(monthly, ["Yr"], "TtlLayoffs", ["Mnth"], ["Mnth"])


def peak_month_each_country(clean: DataFrame) -> DataFrame:
    """Per country, the (year, month) with the largest sum, ties to the earliest."""
    monthly = (_dated(clean.where(F.col("country").isNotNull()))
               .groupBy("country", "Yr", "Mnth").agg(F.sum("total_laid_off").alias("TtlLayoffs")))
    return argmax_per_group(monthly, ["country"], "TtlLayoffs", ["Yr", "Mnth"], ["Yr", "Mnth"])


def industry_shares_by_month(clean: DataFrame) -> DataFrame:
    """Each industry's share of every month's reported layoffs (shares sum to 100 per month)."""
    sums = (_dated(filter_reported(clean, "total_laid_off"))
            .groupBy("Yr", "Mnth", "industry").agg(F.sum("total_laid_off").alias("layoffs")))
    month_total = F.sum("layoffs").over(Window.partitionBy("Yr", "Mnth"))
    return (sums.withColumn("month_total", month_total)
            .withColumn("share_pct", F.col("layoffs") * 100.0 / F.col("month_total")))


def _grand_total_share(df: DataFrame, col: str) -> DataFrame:
    """Add share_pct = 100 * col / (sum of col over all rows); NULL for a NULL or zero total.

    The grand total is an uncorrelated scalar subquery, evaluated once and inlined.
    """
    total = df.agg(F.sum(col)).scalar()
    return df.withColumn("share_pct", F.when(total != 0, F.col(col) * 100.0 / total))


def totals_by_country(clean: DataFrame) -> DataFrame:
    """Rounds, layoffs, funds and share of all layoffs per country (NULL a group)."""
    sums = clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("total_laid_off").alias("ttl_laid_off"),
        F.sum("funds_raised_millions").alias("funds"),
    )
    return _grand_total_share(sums, "ttl_laid_off")


def industry_mix_by_country(clean: DataFrame) -> DataFrame:
    """Rounds and layoffs per (country, industry), NULLs as groups, with each cell's share of its
    country's layoffs (NULL when the country total is NULL or zero).

    The cells are a partial aggregate; the country total is a window over the cells, whose
    count per country is bounded by the number of industries.
    """
    cells = clean.groupBy("country", "industry").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("total_laid_off").alias("ttl_laid_off"))
    country_total = F.sum("ttl_laid_off").over(Window.partitionBy("country"))
    return cells.withColumn("share_of_country_pct",
                            F.when(country_total != 0, F.col("ttl_laid_off") * 100.0 / country_total))


def totals_by_stage(clean: DataFrame) -> DataFrame:
    """Rounds, distinct companies and layoffs per funding stage (NULL a group)."""
    return clean.groupBy("stage").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_distinct("company").alias("companies"),
        F.sum("total_laid_off").alias("ttl_laid_off"),
    )


def history_by_company(clean: DataFrame) -> DataFrame:
    """One history line per non-NULL company: rounds, dated span, totals and largest round."""
    return clean.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count("date").alias("dated_rounds"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("total_laid_off").alias("ttl_laid_off"),
        F.max("total_laid_off").alias("max_round"),
        F.sum("funds_raised_millions").alias("ttl_funds"),
    )


def top_companies_each_country(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k companies with most reported layoffs in each country, ranked 1..k."""
    sums = (filter_reported(clean, "total_laid_off").where(F.col("country").isNotNull())
            .groupBy("country", "company").agg(F.sum("total_laid_off").alias("ttl_laid_off")))
    ranked = top_k_per_group(sums, ["country"], [F.col("ttl_laid_off").desc(), F.col("company").asc_nulls_first()],
                             k, "company_rank")
    return ranked.select("country", "company_rank", "company", "ttl_laid_off")


def leading_companies_by_industry(clean: DataFrame) -> DataFrame:
    """Per non-NULL industry, every company (over all sites) tied for the most reported layoffs."""
    sums = (filter_reported(clean, "total_laid_off").where(F.col("industry").isNotNull())
            .groupBy("industry", "company").agg(F.sum("total_laid_off").alias("company_layoffs")))
    return ties_at_group_max(sums, ["industry"], "company_layoffs", total="industry_layoffs").select(
        "industry", "company", "company_layoffs", "industry_layoffs")


def industry_year_changes(clean: DataFrame) -> DataFrame:
    """Layoffs per industry and year with the previous year's total and the change in percent."""
    sums = (_dated(filter_reported(clean, "total_laid_off"))
            .groupBy("industry", "Yr").agg(F.sum("total_laid_off").alias("ttl_laid_off")))
    prev = sums.select(F.col("industry").alias("__ind"), (F.col("Yr") + 1).alias("__yr"),
                       F.col("ttl_laid_off").alias("prev_total"))
    joined = sums.join(prev, sums["industry"].eqNullSafe(prev["__ind"]) & (sums["Yr"] == prev["__yr"]), "left")
    change = F.when(F.col("prev_total") != 0,
                    (F.col("ttl_laid_off") - F.col("prev_total")) * 100.0 / F.col("prev_total"))
    return joined.select("industry", "Yr", "ttl_laid_off", "prev_total", change.alias("change_pct"))


def running_totals_by_company(clean: DataFrame) -> DataFrame:
    """Per company and layoff date: the day's total and the cumulative total and rounds so far.

    Rows are first reduced to one per (company, date), so the running window sees at most one
    row per calendar day for each company, however many rounds a hot company reports.
    """
    days = (clean.where(F.col("company").isNotNull() & F.col("date").isNotNull()
                        & F.col("total_laid_off").isNotNull())
            .groupBy("company", "date")
            .agg(F.sum("total_laid_off").alias("day_total"), F.count(F.lit(1)).alias("day_rounds")))
    w = Window.partitionBy("company").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("company", "date", "day_total", F.sum("day_total").over(w).alias("running_total"),
                       F.sum("day_rounds").over(w).alias("rounds_to_date"))


def fill_industry_by_company(filled: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Second fill pass: industries still missing take the smallest industry of the same
    company at any location.

    One pass reaches the fixed point: every filled value equals the smallest present industry of
    its company, so a second pass finds the same donors and changes nothing.

    ``donors`` may be the standardised rows before deduplication and the first pass: neither changes
    the smallest industry of a company, and only two of their columns are then read and shuffled.
    """
    return fill_from_peers(filled, "industry", ["company"], donors).select(*LAYOFF_COLUMNS)


# --- audits -------------------------------------------------------------------------------

def distinct_value_counts(df: DataFrame, cols: list[str] = AUDIT_COLUMNS) -> DataFrame:
    """Rows per (column_name, value), NULL a value, for each audited column (binary compare)."""
    long = to_rows(df, [(c, F.col(c)) for c in cols], ["column_name", "value"])
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal) with more than one row, and copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def peer_candidate_pairs(staged: DataFrame) -> DataFrame:
    """Every (row lacking industry, peer row with one) pair of equal company and location.

    The pairs are the output, so their number is inherent; they are produced from one row per
    (company, location) on each side with its multiplicity, so the join itself never pairs raw
    rows. The expansion happens after it, in portions that are dealt out to all tasks, as a single
    company can have most of the pairs.
    """
    keys = F.col("company").isNotNull() & F.col("location").isNotNull()
    lacking = (staged.where(keys & F.col("industry").isNull())
               .groupBy("company", "location").agg(F.count(F.lit(1)).alias("n1")))
    peers = (staged.where(keys & F.col("industry").isNotNull())
             .groupBy("company", "location", "industry").agg(F.count(F.lit(1)).alias("n2")))
    pairs = lacking.join(peers.withColumnRenamed("industry", "peer_industry"), ["company", "location"])
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n1") * F.col("n2") - 1, F.lit(PAIRS_AT_ONCE).cast("long"))).alias("__begin")
    portions = (pairs.select("company", "location", "peer_industry", (F.col("n1") * F.col("n2")).alias("__n"), begin)
                .repartition(int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    size = F.least(F.col("__n") - F.col("__begin"), F.lit(PAIRS_AT_ONCE)).cast("int")
    return (portions.select("company", "location", "peer_industry", F.explode(F.sequence(F.lit(1), size)))
            .select("company", "location", F.lit(None).cast("string").alias("industry"),
                    F.col("company").alias("peer_company"), F.col("location").alias("peer_location"),
                    "peer_industry"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks (text columns only) and distinct non-NULL values.

    Each row becomes one (column, value) row per column, reduced by a partial aggregate on
    (column, value) before the shuffle; floating values are normalised so -0.0 equals 0.0.
    An empty table has a row of zeros for each column.
    """
    fields = df.schema.fields
    text = {f.name for f in fields if isinstance(f.dataType, StringType)}

    def as_text(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = c + F.lit(0.0)
        return c.cast("string")

    long = to_rows(df, [(f.name, as_text(f)) for f in fields], ["column_name", "value"])
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    is_text = F.col("column_name").isin(*text) if text else F.lit(False)
    blank = F.when(F.trim("value") == "", F.col("cnt")).otherwise(F.lit(0))
    found = values.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_null"),
        F.sum(blank).alias("n_blank"),
        F.count("value").alias("n_distinct"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("n_rows", "n_null", "n_blank", "n_distinct")}
    counts["n_blank"] = F.when(is_text, counts["n_blank"])
    return names.join(found, "column_name", "left").select("column_name", *[c.alias(n) for n, c in counts.items()])


def spelling_variants(df: DataFrame, cols: list[str], fold) -> DataFrame:
    """Folds written in at least two distinct raw ways: (column_name, fold, spellings, rows).

    Raw values are first counted (partial aggregate), the fold is computed once per distinct
    value, and only the spellings of one fold are collected together.
    """
    long = to_rows(df, [(c, F.col(c)) for c in cols], ["column_name", "value"]).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    folded = counts.withColumn("fold", fold(F.col("value")))
    return (folded.where(F.col("fold").isNotNull())
            .groupBy("column_name", "fold")
            .agg(F.array_sort(F.collect_list("value")).alias("spellings"), F.sum("cnt").alias("rows"),
                 F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") >= 2).drop("__n"))


# --- jobs: (spark, source_dir) -> DataFrame ---------------------------------------------

def monthly_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly series behind the peak-month report."""
    return monthly_series(cleaned_unfilled(spark, source_dir))


def yearly_peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peak month of each year."""
    return peak_month_each_year(cleaned_unfilled(spark, source_dir))


def peak_month_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peak month of each country."""
    return peak_month_each_country(cleaned_unfilled(spark, source_dir))


def industry_monthly_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each industry's share of each month's reported layoffs."""
    return industry_shares_by_month(cleaned(spark, source_dir))


def country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layoffs, rounds, funds and share per country."""
    return totals_by_country(cleaned_unfilled(spark, source_dir))


def country_industry_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layoffs per country and industry with each cell's share of its country, for a heatmap."""
    return industry_mix_by_country(cleaned(spark, source_dir))


def stage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layoffs, rounds and companies per funding stage."""
    return totals_by_stage(cleaned_unfilled(spark, source_dir))


def company_layoff_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One history line per company."""
    return history_by_company(cleaned_unfilled(spark, source_dir))


def top_companies_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three companies with most layoffs in each country."""
    return top_companies_each_country(cleaned_unfilled(spark, source_dir))


def industry_leaders_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading company of each industry over all its sites."""
    return leading_companies_by_industry(cleaned(spark, source_dir))


def industry_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layoffs per industry and year with the change from the previous year."""
    return industry_year_changes(cleaned(spark, source_dir))


def company_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative layoffs per company and layoff date."""
    return running_totals_by_company(cleaned_unfilled(spark, source_dir))


def industry_fill_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-pass industry fill from the same company at any location."""
    filled = fill_industry(standardized_unique(load_layoffs(spark, source_dir))).select(*LAYOFF_COLUMNS)
    return fill_industry_by_company(filled)


def layoffs_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value domains of company, location, industry and country after trim and dedup."""
    return distinct_value_counts(deduplicate(trim_strings(load_layoffs(spark, source_dir))))


def layoffs_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed raw rows repeated in all nine columns, with their number of copies."""
    return duplicate_groups(trim_strings(load_layoffs(spark, source_dir)))


def industry_peer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview of the industry fill: (row lacking industry, peer with one) pairs."""
    return peer_candidate_pairs(standardized_unique(load_layoffs(spark, source_dir)))


def layoffs_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct counts of every raw column."""
    return column_profile(load_layoffs(spark, source_dir))


def location_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names written several ways (case, spacing, accents, Unicode composition)."""
    return spelling_variants(load_layoffs(spark, source_dir), ["location", "country"], fold_accents_spacing_case)


def company_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names written several ways (case, surrounding and inner spaces)."""
    return (spelling_variants(load_layoffs(spark, source_dir), ["company"], fold_spacing_case).where("fold != ''")
            .drop("column_name"))


def approx_distinct_companies_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct companies per dated month (HyperLogLog++, 1% rsd)."""
    rows = _dated(cleaned_unfilled(spark, source_dir).where(F.col("company").isNotNull()))
    return rows.groupBy("Yr", "Mnth").agg(approx_distinct("company").cast("double").alias("companies_est"))


def approx_layoff_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of round size per industry."""
    rows = filter_reported(cleaned(spark, source_dir), "total_laid_off")
    q = approx_quantiles("total_laid_off", [0.5, 0.9])
    return rows.groupBy("industry").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "industry", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies holding at least 1% of raw rounds, found in one pass with bounded memory.

    Estimates are off by far less than 0.25% of the rounds, so keeping those of at least 0.75%
    returns every company with 1% or more and none below 0.5%.
    """
    company = trim_spaces("company")
    names = load_layoffs(spark, source_dir).select(F.when(company != "", company).alias("company"))
    return (heavy_hitters(names, "company", HEAVY_SHARE).where(F.col("estimate") >= F.col("n") * HEAVY_SHARE)
            .select(F.col("item").alias("company"), F.col("estimate").cast("double").alias("rounds_est")))


def sampled_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """A uniform 1% Bernoulli sample of raw layoff rounds."""
    return bernoulli_sample(load_layoffs(spark, source_dir), SAMPLE_FRACTION)


def cluster_company_names(layoffs: DataFrame) -> DataFrame:
    """Company folds grouped into clusters of names one edit apart, closed transitively.

    Fold: lower case, white space trimmed and collapsed; NULL and empty folds are skipped. Each
    fold gets the smallest fold of its connected component and the component's size.
    """
    folds = (layoffs.select(fold_spacing_case("company").alias("fold"))
             .where(F.col("fold").isNotNull() & (F.col("fold") != "")).distinct())
    work_root(layoffs.sparkSession)
    # Names are numbered once, and all steps of the search work on the numbers, which are smaller and faster to compare.
    folds = folds.withColumn("vertex", F.monotonically_increasing_id()).checkpoint()
    comps = folds.join(connected_components(folds.select("vertex"), edit_distance_one_edges(folds, "fold", "vertex")), "vertex")
    clusters = comps.groupBy("component").agg(F.min("fold").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(clusters, "component").select("fold", "cluster", "cluster_size")


def company_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names that are probably the same firm: equal after folding or one edit apart."""
    return cluster_company_names(load_layoffs(spark, source_dir))


def canonical_company_names(clean: DataFrame) -> DataFrame:
    """The rows with each company replaced by the most used spelling of its name cluster.

    Spellings are counted per (fold, spelling) before anything joins; the clusters are built
    from those spellings, the winner of a cluster is the spelling on most rows (ties to the
    smallest), and the rows then join a table with one row per fold. Rows whose company folds to NULL or '' keep it. The spelling as reported
    stays beside it as ``company_as_reported``. ``clean`` is read twice and should be a stored table.
    """
    keyed = clean.withColumn("__fold", fold_spacing_case("company"))
    work_root(clean.sparkSession)
    # One row per (fold, spelling): far fewer than rows, and checkpointed so the clusters and
    # the winners read it instead of re-running the cleaning plan.
    spellings = keyed.groupBy("__fold", "company").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    clusters = cluster_company_names(spellings.select("company")).select(F.col("fold").alias("__fold"), "cluster")
    best = (spellings.join(clusters, "__fold").groupBy("cluster", "company").agg(F.sum("n").alias("n"))
            .groupBy("cluster").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("company"))).alias("__w"))
            .select("cluster", F.col("__w.company").alias("__canonical")))
    by_fold = clusters.join(best, "cluster").select("__fold", "__canonical")
    joined = keyed.join(by_fold, "__fold", "left")
    cols = [F.coalesce("__canonical", "company").alias("company") if c == "company" else F.col(c)
            for c in LAYOFF_COLUMNS]
    return joined.select(*cols, F.col("company").alias("company_as_reported"))


def company_name_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned layoffs with one spelling per probable firm, so reports stop splitting it."""
    run = new_run_dir(spark, "company_name_canonical")
    return canonical_company_names(write_table(cleaned(spark, source_dir), f"{run}/clean"))
