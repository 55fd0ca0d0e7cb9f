"""Repeat risk and cleaning regardless of letter case."""

from collections import Counter

import pytest

from tableprep.operators.spelling import unify_case
from tableprep.plans.layoffs_nocase import clean_ignoring_case, layoffs_clean_nocase
from tableprep.plans.layoffs_risk import layoff_repeat_risk
from tableprep.plans.layoffs_risk_sql import LAYOFF_REPEAT_RISK_SQL, LAYOFFS_CLEAN_NOCASE_SQL
from tableprep.schemas import LAYOFFS_SCHEMA
from tests.conftest import assert_same_bag, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_their_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_bag(rows_of(layoff_repeat_risk(spark, source)), sql_rows(source, LAYOFF_REPEAT_RISK_SQL))
    cleaned = rows_of(layoffs_clean_nocase(spark, source))
    assert_same_bag(cleaned, sql_rows(source, LAYOFFS_CLEAN_NOCASE_SQL))
    for i in (0, 1, 2, 4, 6, 7):
        values = {r[i] for r in cleaned if r[i] is not None}
        assert len({v.lower() for v in values}) == len(values)


def test_most_used_spelling_wins(spark):
    names = ["ACME", "Acme", "Acme", "zed", "ZED", "Élan", "Elan", "", None]
    found = unify_case(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, i int"), ["name"])
    assert [r.name for r in found.orderBy("i").collect()] == ["Acme", "Acme", "Acme", "ZED", "ZED", "Élan", "Elan", "", None]


def test_rows_that_differ_in_case_are_repeats_and_peers(spark, scratch):
    rows = [("Acme", "Rome", "Food", 5, None, None, "Seed", "Italy", None), ("ACME", "rome", "FOOD", 5, None, None, "seed", "Italy", None),
            ("Acme", "Rome", None, 7, None, None, "Seed", "ITALY", None)]
    found = clean_ignoring_case(spark.createDataFrame(rows, LAYOFFS_SCHEMA), scratch + "/run").collect()
    assert Counter((r.company, r.industry, r.total_laid_off) for r in found) == {("Acme", "FOOD", 5): 1, ("Acme", "FOOD", 7): 1}  # a tie of spellings
    assert clean_ignoring_case(spark.createDataFrame([], LAYOFFS_SCHEMA), scratch + "/empty").count() == 0
