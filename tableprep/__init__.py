"""tableprep: cleaning, member ETL and reporting jobs written as Spark DataFrame plans.

Layout:
  functions/  Column -> Column expressions (text rules, time of day, bins, display formats)
  operators/  DataFrame -> DataFrame building blocks (cleaning, audits, ranking, sketches, graphs)
  sources/    readers and writers (declared-schema Parquet and CSV, staged copies, run folders)
  plans/      the jobs themselves: layoffs cleaning and reports, member ETL, change logs, models
  streaming/  Structured Streaming versions of the feed and change-log jobs
"""

__version__ = "0.1.0"
