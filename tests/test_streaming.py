"""Streaming jobs: final results equal the batch definition, over one batch and over many."""

import pytest
from pyspark.sql import functions as F

from tableprep.plans import feed as FD
from tableprep.plans import feed_sql, members_sql
from tableprep.streaming import feed as SF
from tableprep.streaming import members as SM
from tests.conftest import assert_same_bag, rows_of, sql_rows

STREAM_CASES = [
    (SF.feed_dedup_stream, feed_sql.FEED_DEDUP_STREAM_SQL),
    (SF.feed_monthly_totals_stream, feed_sql.FEED_MONTHLY_TOTALS_STREAM_SQL),
    (SF.feed_peak_month_stream, feed_sql.FEED_PEAK_MONTH_STREAM_SQL),
    (SF.feed_company_totals_stream, feed_sql.FEED_COMPANY_TOTALS_STREAM_SQL),
    (SF.feed_late_reports, feed_sql.FEED_LATE_REPORTS_SQL),
    (SF.feed_weekly_arrivals, feed_sql.FEED_WEEKLY_ARRIVALS_SQL),
    (SF.layoffs_feed_stream_clean, feed_sql.LAYOFFS_FEED_STREAM_CLEAN_SQL),
    (SM.gym_changes_stream_upsert, members_sql.GYM_MEMBER_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_single_batch_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_bag(rows_of(job(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_company_bursts_match_reference_sql(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        assert_same_bag(rows_of(FD.feed_company_bursts(spark, folder)), sql_rows(folder, feed_sql.FEED_COMPANY_BURSTS_SQL))


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, tmp_path_factory):
    """The odd feed and change log cut into seven files each, so a stream sees seven batches,
    with redelivered reports and late changes landing in later batches than their originals."""
    out = str(tmp_path_factory.mktemp("split"))
    for name, order in (("layoff_feed", "received_at"), ("gym_changes", "change_id")):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        (df.withColumn("__part", (F.abs(F.hash(*df.columns)) % 7))
           .repartition(7, "__part").sortWithinPartitions(order).drop("__part")
           .write.parquet(f"{out}/{name}.parquet"))
    for name in ("gym", "layoffs"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_many_batches_match_reference_sql(spark, split_dir, job, sql, scratch):
    got = rows_of(job(spark, split_dir, run_dir=f"{scratch}/run", files_per_batch=1))
    assert_same_bag(got, sql_rows(split_dir, sql))
    again = rows_of(job(spark, split_dir, run_dir=f"{scratch}/run", files_per_batch=1))
    assert_same_bag(again, got)
