"""The layoffs cleaning job for sources that spell names in any letter case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.clean import deduplicate, text_columns, trim_strings
from tableprep.operators.spelling import respellings, unify_case
from tableprep.plans.layoffs import drop_unreported, fill_industry, load_layoffs, respell
from tableprep.schemas import LAYOFF_COLUMNS
from tableprep.session import new_run_dir
from tableprep.sources.tables import stage_copy, write_table

#: Columns that the spelling rules may change after the first pass; the others keep their one spelling.
RESPELLED = ["location", "industry", "country"]


def clean_ignoring_case(raw: DataFrame, run: str) -> DataFrame:
    """The seven cleaning steps with text compared regardless of case: 'ACME' and 'Acme' are one company.

    Values that differ only in case take their most used spelling, once before repeats are removed and once
    after the spelling rules. So repeats, peers and reports on the result group such names together.
    ``run`` is a new folder for the intermediate tables.
    """
    trimmed = trim_strings(raw)
    texts = text_columns(trimmed)
    first = write_table(respellings(trimmed, texts), f"{run}/respelled_first")
    staged = write_table(respell(deduplicate(unify_case(trimmed, texts, first))), f"{run}/unique")
    second = write_table(respellings(staged, RESPELLED), f"{run}/respelled_second")
    return drop_unreported(fill_industry(unify_case(staged, RESPELLED, second))).select(*LAYOFF_COLUMNS)


def layoffs_clean_nocase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw layoffs regardless of letter case and write the result as ``layoffs_staging`` in a new run folder."""
    run = new_run_dir(spark, "layoffs_clean_nocase")
    copy = stage_copy(load_layoffs(spark, source_dir), f"{run}/layoffs_copy")
    return write_table(clean_ignoring_case(copy, run), f"{run}/layoffs_staging")
