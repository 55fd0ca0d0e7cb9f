"""Change-log jobs, the feed merge and the CSV export against reference SQL and round trips."""

import pytest
from tableprep.plans import feed as FD
from tableprep.plans import members as M
from tableprep.plans import feed_sql, members_sql
from tests.conftest import assert_same_bag, rows_of, sql_rows

CASES = [
    (M.gym_changes_audit, members_sql.GYM_CHANGES_AUDIT_SQL),
    (M.gym_member_upsert, members_sql.GYM_MEMBER_UPSERT_SQL),
    (M.member_history, members_sql.MEMBER_HISTORY_SQL),
    (FD.layoffs_feed_merge, feed_sql.LAYOFFS_FEED_MERGE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_bag(rows_of(job(spark, path)), sql_rows(path, sql))


def test_upsert_is_idempotent_and_resumable(spark, odd_dir, scratch):
    first = rows_of(M.gym_member_upsert(spark, odd_dir, run_dir=f"{scratch}/u"))
    again = rows_of(M.gym_member_upsert(spark, odd_dir, run_dir=f"{scratch}/u"))
    assert_same_bag(again, first)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_csv_round_trip_of_awkward_text(spark, scratch):
    from tableprep.schemas import LAYOFFS_SCHEMA
    from tableprep.sources.csv import read_csv, write_csv
    # Made-up rows with blanks, padding, quotes, commas, line breaks and a NULL in every column.
    rows = [(" a ", "", None, 0, "", None, 'say "hi"', "x,y", 1.5),
            (None, "  ", "\tz", None, None, None, "", None, None),
            ("line\nfeed", "carriage\rreturn", "both\r\n", 1, "\n", None, "\r", '"\r\n"', 0.0)]
    df = spark.createDataFrame(rows, LAYOFFS_SCHEMA)
    write_csv(df, f"{scratch}/c")
    assert_same_bag(rows_of(read_csv(spark, f"{scratch}/c", LAYOFFS_SCHEMA)), rows_of(df))


def test_jobs_pick_up_new_input_in_the_same_run_folder(spark, small_dir, scratch):
    source = f"{scratch}/source"
    for name in ("layoffs", "gym"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    jobs = [(FD.layoffs_feed_merge, "layoff_feed", "feed_id"), (M.gym_member_upsert, "gym_changes", "change_id"), (M.member_history, "gym_changes", "change_id")]
    for half in (0, 1):
        for name, key in {(t, k) for _, t, k in jobs}:
            spark.read.parquet(f"{small_dir}/{name}.parquet").where(f"{key} % 2 = {half}").write.mode("append").parquet(f"{source}/{name}.parquet")
        results = [job(spark, source, f"{scratch}/{job.__name__}") for job, _, _ in jobs]
    for (job, _, _), got in zip(jobs, results):
        assert_same_bag(rows_of(got), rows_of(job(spark, small_dir)))


def test_landing_a_csv_checks_every_column(spark, scratch):
    from tableprep.sources.csv import land_csv, write_csv
    # Made-up rows; the second has text in the place of a number.
    write_csv(spark.createDataFrame([("a", "1"), ("b", "x")], "name string, n string"), f"{scratch}/bad")
    with pytest.raises(Exception):
        land_csv(spark, f"{scratch}/bad", "name string, n int", f"{scratch}/landed")
    write_csv(spark.createDataFrame([("a", "1"), (None, "2")], "name string, n string"), f"{scratch}/good")
    assert_same_bag(rows_of(land_csv(spark, f"{scratch}/good", "name string, n int", f"{scratch}/landed")), [("a", 1), (None, 2)])
