"""Member ETL tables and member reports against reference SQL in DuckDB."""

import pytest
from pyspark.sql import functions as F

from tableprep.functions.timeofday import format_hhmm, hour_bin
from tableprep.plans import gym as G
from tableprep.plans import gym_reports as R
from tableprep.plans import gym_sql as Q
from tests.conftest import assert_same_bag, rows_of, sql_rows

CASES = [
    (G.gym_member_data, Q.GYM_MEMBER_DATA_SQL),
    (G.gym_dim_days, Q.GYM_DIM_DAYS_SQL),
    (G.gym_dim_lessons, Q.GYM_DIM_LESSONS_SQL),
    (G.gym_dim_drinks, Q.GYM_DIM_DRINKS_SQL),
    (G.gym_member_wide, Q.GYM_MEMBER_WIDE_SQL),
    (G.gym_key_violations, Q.GYM_KEY_VIOLATIONS_SQL),
    (G.gym_column_violations, Q.GYM_COLUMN_VIOLATIONS_SQL),
    (R.gym_weekday_traffic, Q.GYM_WEEKDAY_TRAFFIC_SQL),
    (R.gym_lesson_popularity, Q.GYM_LESSON_POPULARITY_SQL),
    (R.gym_drink_popularity, Q.GYM_DRINK_POPULARITY_SQL),
    (R.gym_hour_profile, Q.GYM_HOUR_PROFILE_SQL),
    (R.gym_lesson_pairs, Q.GYM_LESSON_PAIRS_SQL),
    (R.gym_visit_mismatch, Q.GYM_VISIT_MISMATCH_SQL),
    (R.gym_lessons_by_age_band, Q.GYM_LESSONS_BY_AGE_BAND_SQL),
    (R.gym_traffic_heatmap, Q.GYM_TRAFFIC_HEATMAP_SQL),
    (R.gym_age_band_profile, Q.GYM_AGE_BAND_PROFILE_SQL),
    (R.gym_trainer_load, Q.GYM_TRAINER_LOAD_SQL),
    (R.gym_subscription_mix, Q.GYM_SUBSCRIPTION_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_bag(rows_of(job(spark, path)), sql_rows(path, sql))


def test_time_of_day_boundaries(spark):
    # Made-up check-in times covering every rounding and wrap-around case, plus malformed text.
    cases = {"00:00:00": ("00:00", 1), "00:29:59": ("00:29", 1), "00:30:00": ("00:30", 2),
             "08:05:59": ("08:05", 9), "22:29:00": ("22:29", 23), "22:30:00": ("22:30", 24),
             "23:29:00": ("23:29", 24), "23:30:00": ("23:30", 1), "": (None, None), None: (None, None),
             "24:00:00": (None, None), "8:05:00": (None, None), "08:05": (None, None),
             "08:05:00\n": (None, None), " 08:05:00": (None, None), "08:60:00": (None, None)}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.hm, r.b) for r in df.select("t", format_hhmm("t").alias("hm"), hour_bin("t").alias("b")).collect()}
    assert got == cases


def test_hour_bin_every_minute(spark):
    df = spark.range(24 * 60).select(
        F.format_string("%02d:%02d:00", (F.col("id") / 60).cast("int"), F.col("id") % 60).alias("t"), "id")
    for r in df.select("id", hour_bin("t").alias("b")).collect():
        h, m = divmod(r.id, 60)
        assert r.b == (h + (1 if m >= 30 else 0)) % 24 + 1


def test_flags_are_substring_tests(spark):
    # Made-up lesson lists: 'HIT' is found inside 'white' but not inside 'HIIT'.
    df = spark.createDataFrame([(1, "Yoga, HIT"), (2, "hit"), (3, "white"), (4, "HIIT"), (5, ""), (6, None)],
                               "id long, fav_group_lesson string")
    got = {r.ID: r.HIT for r in G.build_dim_lessons(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_etl_load_is_all_or_nothing(spark, odd_dir, small_dir, scratch):
    for folder in (small_dir, odd_dir):
        summary = {r.table_name: r for r in G.gym_etl_load(spark, folder, run_dir=f"{scratch}/{folder[-5:]}").collect()}
        assert set(summary) == {"MemberData", "dim_Days", "dim_Lessons", "dim_Drinks"}
        keys = sql_rows(folder, Q.GYM_KEY_VIOLATIONS_SQL)
        for r in summary.values():
            assert r.rows_written == (r.rows_offered if r.accepted else 0)
            if keys:
                assert not r.accepted


def test_quarantine_splits_every_row(spark, odd_dir, scratch):
    n = spark.read.parquet(f"{odd_dir}/gym.parquet").count()
    run = f"{scratch}/q"
    first = {r.table_name: (r.rows_written, r.rows_quarantined) for r in G.gym_load_quarantine(spark, odd_dir, run_dir=run).collect()}
    for written, quarantined in first.values():
        assert written + quarantined == n
    again = {r.table_name: (r.rows_written, r.rows_quarantined) for r in G.gym_load_quarantine(spark, odd_dir, run_dir=run).collect()}
    assert again == first
