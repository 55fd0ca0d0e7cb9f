"""Typed tables that exist before a load, and the dictionary made from what they declare."""

import pytest

from tableprep.operators.constraints import TableSpec, in_range, max_length, not_null, prune_to_keys
from tableprep.plans.gym import TARGETS, load_gym, load_with_quarantine
from tableprep.plans.gym_dictionary import gym_data_dictionary
from tableprep.sources.declared import RefusedLoad, create_table, declaration, insert_rows, read_declared
from tableprep.sources.tables import read_written

SPEC = TableSpec("people", {"ID": "bigint", "name": "string", "age": "smallint"}, ["ID"],
                 not_null("ID", "name") + max_length(5, "name") + in_range(0, 120, "age"))


def test_a_refused_load_leaves_an_empty_typed_table(spark, scratch):
    path = f"{scratch}/people"
    assert create_table(spark, path, SPEC).count() == 0
    for bad in ([(1, "Ann", 200)], [(1, "Ann", 3), (1, "Bob", 4)], [(None, "Ann", 3)], [(1, None, 3)], [(1, "Annabel", 3)]):
        with pytest.raises(RefusedLoad):
            insert_rows(spark.createDataFrame(bad, "ID long, name string, age int"), path, "first")
        table = read_declared(spark, path)
        assert table.dtypes == list(SPEC.columns.items()) and table.count() == 0


def test_inserts_add_up_and_repeat_safely(spark, scratch):
    path = f"{scratch}/people"
    create_table(spark, path, SPEC)
    rows = spark.createDataFrame([(3, "Ann", 1), (None, "Bob", 2)], "age int, name string, ID long")
    insert_rows(rows, path, "first")
    insert_rows(rows, path, "first")
    with pytest.raises(RefusedLoad):
        insert_rows(rows.limit(1), path, "again")
    table = insert_rows(spark.createDataFrame([("Cy", 3)], "name string, ID long").selectExpr("*", "1 AS age"), path, "second")
    create_table(spark, path, SPEC)
    assert sorted(map(tuple, table.collect())) == [(1, "Ann", 3), (2, "Bob", None), (3, "Cy", 1)]
    stored = declaration(table, "people")
    assert (stored.columns, stored.key) == (SPEC.columns, SPEC.key) and set(stored.rules) == set(SPEC.rules)


def test_pruning_keeps_every_key_of_the_batch_and_shuffles_few_others(spark):
    table, batch = spark.range(100_000).withColumnRenamed("id", "ID"), spark.range(50_000, 200_000, 7_000).withColumnRenamed("id", "ID")
    kept = {r.ID for r in prune_to_keys(table, batch, ["ID"]).collect()}
    assert {r.ID for r in batch.collect() if r.ID < 100_000} <= kept and len(kept) < 100
    assert prune_to_keys(table, batch.limit(0), ["ID"]).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dictionary_describes_the_loaded_tables(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    load_with_quarantine(load_gym(spark, source), scratch)
    found = {(r.table_name, r.column_name): r for r in gym_data_dictionary(spark, source).collect()}
    assert len(found) == 46
    for spec in TARGETS:
        table = read_written(spark, f"{scratch}/{spec.name}").toPandas()
        for i, (c, t) in enumerate(spec.columns.items(), 1):
            r = found[spec.name, c]
            assert (r.position, r.data_type, r.is_key) == (i, t, c == "ID")
            assert (r.n_rows, r.n_null, r.n_distinct) == (len(table), table[c].isna().sum(), table[c].nunique())
            assert not (r.required and r.n_null)
    assert found["dim_Drinks", "fav_drink"].max_length == 255 and found["MemberData", "age"].required
