"""Export the cleaned layoffs and the peak-month reports as CSV folders that read back unchanged.

NULL is written as the marker ``NULL`` and '' as a quoted empty field; padding is kept. Each
export goes to a folder that must not exist yet, so an existing export is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.plans.layoffs import breakdown_peak_month, clean_layoffs, find_peak_month, load_layoffs
from tableprep.schemas import LAYOFFS_SCHEMA
from tableprep.session import new_run_dir
from tableprep.sources.csv import read_csv, write_csv
from tableprep.sources.tables import write_table


def export_reports(clean: DataFrame, folder: str) -> dict[str, str]:
    """Write the cleaned rows and both peak-month reports under ``folder``; returns the paths."""
    paths = {
        "layoffs_staging": f"{folder}/layoffs_staging_csv",
        "peak_month": f"{folder}/peak_month_csv",
        "peak_month_breakdown": f"{folder}/peak_month_breakdown_csv",
    }
    write_csv(clean, paths["layoffs_staging"])
    write_csv(find_peak_month(clean), paths["peak_month"])
    write_csv(breakdown_peak_month(clean), paths["peak_month_breakdown"])
    return paths


def layoffs_report_export(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Export and read the cleaned table back with its declared schema (a round trip).

    The cleaned rows are written once as a Parquet table in the run folder, and the three
    exports read that table, so the cleaning shuffles run once rather than once per export.
    """
    run = new_run_dir(spark, "layoffs_report_export", run_dir)
    clean = write_table(clean_layoffs(load_layoffs(spark, source_dir)), f"{run}/layoffs_staging")
    paths = export_reports(clean, f"{run}/export")
    return read_csv(spark, paths["layoffs_staging"], LAYOFFS_SCHEMA)
