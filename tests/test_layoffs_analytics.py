"""Layoff analyses and audits: reference SQL where results are exact, bounds where approximate."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableprep.operators.sketches import heavy_hitters
from tableprep.plans import layoffs_analytics as A
from tableprep.plans import layoffs_analytics_sql as Q
from tests.conftest import assert_same_bag, duck, rows_of, sql_rows

CASES = [
    (A.monthly_layoffs, Q.MONTHLY_LAYOFFS_SQL),
    (A.yearly_peak_month, Q.YEARLY_PEAK_MONTH_SQL),
    (A.peak_month_by_country, Q.PEAK_MONTH_BY_COUNTRY_SQL),
    (A.industry_monthly_shares, Q.INDUSTRY_MONTHLY_SHARES_SQL),
    (A.country_totals, Q.COUNTRY_TOTALS_SQL),
    (A.stage_totals, Q.STAGE_TOTALS_SQL),
    (A.country_industry_matrix, Q.COUNTRY_INDUSTRY_MATRIX_SQL),
    (A.company_layoff_history, Q.COMPANY_LAYOFF_HISTORY_SQL),
    (A.top_companies_per_country, Q.TOP_COMPANIES_PER_COUNTRY_SQL),
    (A.industry_leaders_by_company, Q.INDUSTRY_LEADERS_BY_COMPANY_SQL),
    (A.industry_year_totals, Q.INDUSTRY_YEAR_TOTALS_SQL),
    (A.company_running_totals, Q.COMPANY_RUNNING_TOTALS_SQL),
    (A.industry_fill_by_company, Q.INDUSTRY_FILL_BY_COMPANY_SQL),
    (A.layoffs_distinct_values, Q.LAYOFFS_DISTINCT_VALUES_SQL),
    (A.layoffs_duplicate_rows, Q.LAYOFFS_DUPLICATE_ROWS_SQL),
    (A.layoffs_column_profile, Q.LAYOFFS_COLUMN_PROFILE_SQL),
    (A.company_spelling_variants, Q.COMPANY_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_bag(rows_of(job(spark, path)), sql_rows(path, sql))


def _fold(v):
    bare = "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))
    return " ".join(bare.lower().split())


def test_location_variants_match_brute_force(spark, odd_dir):
    expected = {}
    for col in ("location", "country"):
        raw = [r[0] for r in duck(odd_dir).execute(f"SELECT {col} FROM layoffs WHERE {col} IS NOT NULL").fetchall()]
        groups = {}
        for v in raw:
            groups.setdefault(_fold(v), Counter())[v] += 1
        for fold, spellings in groups.items():
            if len(spellings) >= 2:
                expected[(col, fold)] = (tuple(sorted(spellings)), sum(spellings.values()))
    got = {(r.column_name, r.fold): (tuple(r.spellings), r.rows)
           for r in A.location_spelling_variants(spark, odd_dir).collect()}
    assert got == expected
    assert any(set(s) >= {"Dusseldorf", "Düsseldorf", "Düsseldorf"} for s, _ in got.values())


def test_heavy_companies_bounds(spark, odd_dir):
    names = [r[0] for r in duck(odd_dir).execute(
        "SELECT trim(company, ' ') FROM layoffs WHERE company IS NOT NULL AND trim(company, ' ') <> ''").fetchall()]
    counts, n = Counter(names), len(names)
    got = {r.company: r.rounds_est for r in A.approx_heavy_companies(spark, odd_dir).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert counts[c] >= 0.005 * n
        assert abs(est - counts[c]) <= 0.005 * n


def test_heavy_hitters_bound_with_few_counters(spark):
    # Made-up skewed rows over many partitions, with more values than counters and some NULLs.
    df = spark.range(0, 20000, numPartitions=13).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 100 != 1, (F.col("id") % 997).cast("string")).alias("v"))
    truth = Counter(r.v for r in df.collect() if r.v is not None)
    rows = heavy_hitters(df, "v", 0.1, counters=128).collect()
    n = sum(truth.values())
    assert rows and rows[0].n == n and rows[0].item == "hot"
    for r in rows:
        assert abs(r.estimate - truth[r.item]) <= 4.7 * n / 128
    assert heavy_hitters(df.limit(0), "v", 0.1).count() == 0


def test_column_profile_of_an_empty_table_has_every_column(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert {tuple(r) for r in A.column_profile(empty).collect()} == {("a", 0, 0, 0, 0), ("b", 0, 0, None, 0)}


def test_reports_without_industry_read_the_raw_table_once(spark, odd_dir):
    for job in (A.monthly_layoffs, A.company_layoff_history, A.stage_totals):
        plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1, plan


def test_sample_is_a_sub_bag_of_plausible_size(spark, odd_dir):
    raw = Counter(rows_of(spark.read.parquet(f"{odd_dir}/layoffs.parquet").select(*A.LAYOFF_COLUMNS)))
    got = Counter(rows_of(A.sampled_layoffs(spark, odd_dir)))
    assert not (got - raw)
    n = sum(raw.values())
    assert abs(sum(got.values()) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_peer_candidates_of_hand_worked_rows(spark):
    # Made-up rows: two lack an industry, three peers have one, and a missing location pairs with nothing.
    rows = [("A", "X", None), ("A", "X", None), ("A", "X", "i1"), ("A", "X", "i1"), ("A", "X", "i2"), ("A", None, None), ("B", "X", "i1")]
    staged = spark.createDataFrame(rows, "company string, location string, industry string")
    got = Counter((r.company, r.industry, r.peer_industry) for r in A.peer_candidate_pairs(staged).collect())
    assert got == {("A", None, "i1"): 4, ("A", None, "i2"): 2}


def test_peer_pairs_of_one_company_are_made_by_several_tasks(spark):
    rows = [("Acme", "Rome", None if i < 400 else f"I{i % 3}") for i in range(1400)]
    staged = spark.createDataFrame(rows, "company string, location string, industry string")
    pairs = A.peer_candidate_pairs(staged)
    tasks = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 400 * 1000 and len(tasks) > 1
    assert {r.peer_industry: r["count"] for r in pairs.groupBy("peer_industry").count().collect()} == {
        i: 400 * sum(r[2] == i for r in rows) for i in ("I0", "I1", "I2")}
