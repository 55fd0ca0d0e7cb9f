"""Merges into bucketed tables: equal to a full rebuild, written only where something changed."""

import pytest
from pyspark.sql import functions as F

from tableprep.plans import feed, members
from tableprep.sources import buckets
from tableprep.sources.buckets import BucketedTables
from tests.conftest import assert_same_bag, rows_of


@pytest.mark.parametrize("job,base,log,row_id,key,table", [
    (feed.layoffs_feed_merge, "layoffs", "layoff_feed", "feed_id", "company", "layoffs"),
    (members.gym_member_upsert, "gym", "gym_changes", "change_id", "id", "members"),
    (members.member_history, "gym", "gym_changes", "change_id", "id", "members"),
], ids=["layoffs_feed_merge", "gym_member_upsert", "member_history"])
def test_a_small_merge_writes_few_buckets_and_equals_a_rebuild(spark, odd_dir, scratch, job, base, log, row_id, key, table):
    source, run = f"{scratch}/source", f"{scratch}/run"
    spark.read.parquet(f"{odd_dir}/{base}.parquet").write.parquet(f"{source}/{base}.parquet")
    rows = spark.read.parquet(f"{odd_dir}/{log}.parquet")
    keys = [r[0] for r in rows.where(f"{key} is not null").groupBy(key).count().orderBy("count", key).limit(2).collect()]
    late = F.coalesce(F.col(key).isin(keys), F.lit(False))
    rows.where(~late).write.parquet(f"{source}/{log}.parquet")
    job(spark, source, run)
    rows.where(late).write.mode("append").parquet(f"{source}/{log}.parquet")
    got = rows_of(job(spark, source, run))
    assert_same_bag(got, rows_of(job(spark, odd_dir)))
    tables = BucketedTables(spark, f"{run}/{table}", key)
    first, second = tables.merges()
    assert 1 <= spark.read.parquet(f"{second}/changed/attempt-*").count() <= 2
    assert_same_bag(rows_of(job(spark, source, run)), got)
    assert tables.merges() == [first, second]


def test_unfinished_merges_count_for_nothing_and_many_parts_become_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "PARTS", 2)
    tables = BucketedTables(spark, f"{scratch}/t", "k", 4)
    none = spark.createDataFrame([], "k string, n long")

    def add(rows, build=lambda state: state.groupBy("k").agg(F.sum("n").alias("n"))):
        return tables.merge(spark.createDataFrame(rows, "row long, k string, n long"), "row", lambda state: state, {"sums": build}, start=none)

    assert len(add([])) == 4 and rows_of(tables.read("sums")) == []
    add([(1, "a", 1), (2, None, 5)])
    with pytest.raises(Exception):
        add([(3, "a", 1)], lambda state: state.select("missing"))
    assert_same_bag(rows_of(tables.read("sums")), [("a", 1), (None, 5)])
    add([(1, "a", 1), (3, "a", 1)])
    for i in range(4, 9):
        add([(i, "abcdefgh"[i - 1], i)])
    assert_same_bag(rows_of(tables.read("sums")), [("a", 2), (None, 5), *[("abcdefgh"[i - 1], i) for i in range(4, 9)]])
    assert len(tables.sources()) <= 3 and add([(8, "h", 8)]) == []


def test_unique_rows_are_shuffled_once_and_lie_where_they_are_written(spark, scratch):
    tables = BucketedTables(spark, f"{scratch}/t", "k", 4)
    got = tables.unique(spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, None), (None, None)], "k string, n long"))
    assert_same_bag(rows_of(got.select("k", "n")), [("a", 1), ("b", 1), (None, None)])
    plan = tables.unique(spark.range(9).select(F.col("id").cast("string").alias("k")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_unique_rows_are_held_once_and_equal_those_of_a_distinct(spark, scratch):
    tables = BucketedTables(spark, f"{scratch}/t", "k", 4)
    rows = spark.createDataFrame([("a", 0.0, 1), ("a", -0.0, 1), ("b", -0.0, 1), ("c", float("nan"), 1), ("c", float("nan"), 1), ("", None, 1), (None, None, 1),
                                  (None, None, 1), (None, None, None), ("a ", 0.0, 1)], "k string, x double, n int")
    got = tables.unique(rows)
    assert sorted(map(repr, got.select("k", "x", "n").collect())) == sorted(map(repr, rows.distinct().collect()))
    assert tables.unique(rows.limit(0)).collect() == []
    plan = got.sortWithinPartitions(buckets.BUCKET)._jdf.queryExecution().executedPlan().toString()  # the order that the write asks for
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_buckets_are_dealt_to_more_tasks_as_the_partitions_grow(spark, scratch):
    tables, usual = BucketedTables(spark, f"{scratch}/t", "k", 4), spark.conf.get("spark.sql.shuffle.partitions")
    one_key = spark.range(2000).select(F.lit("a").alias("k"), "id")
    shares = []
    try:
        for partitions in (4, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shares.append(tables.placed(one_key).select(buckets.SHARE).distinct().count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert shares == [buckets.SPREAD, 64]
