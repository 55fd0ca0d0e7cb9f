"""Layoffs cleaning and reports against reference SQL in DuckDB, on the small and odd tables."""

import pytest

from tableprep.plans import layoffs as L


def test_industry_leaders_of_hand_worked_rows(spark):
    # Made-up rounds: two sites of one industry tie, one industry is unreported, one is missing.
    rows = [("A", "X", "i1", 10, "US"), ("A", "X", "i1", 5, "US"), ("B", "Y", "i1", 15, "FR"), ("C", "Z", "i1", 3, "FR"),
            ("D", "X", "i2", None, "US"), ("E", "X", None, 9, "US"), ("F", None, "i3", 1200, "US")]
    clean = spark.createDataFrame(rows, "company string, location string, industry string, total_laid_off int, country string")
    assert [tuple(r) for r in L.lead_sites_by_industry(clean).collect()] == [
        ("i1", "A", "X", "US", "15", "33"), ("i1", "B", "Y", "FR", "15", "33"), ("i3", "F", None, "US", "1,200", "1,200")]
