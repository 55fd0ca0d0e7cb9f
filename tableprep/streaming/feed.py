"""Streaming jobs over the layoff report feed.

The feed redelivers reports, possibly far apart, so every job first drops repeated feed_ids
with streaming state (kept for all ids, as a redelivery may come at any time; use the RocksDB
state store on clusters). Running totals are update-mode aggregations written through a
``BatchLog``; the landing and quarantine tables are exactly-once file sinks or logs. Each job
runs with ``availableNow`` to the end of what has arrived and can be restarted from its
checkpoint with the same ``run_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)
from pyspark.storagelevel import StorageLevel

from tableprep.functions.text import trim_spaces
from tableprep.operators.clean import trim_strings
from tableprep.operators.rank import top_k
from tableprep.plans.layoffs import drop_unreported, respell
from tableprep.schemas import LAYOFF_COLUMNS, LAYOFF_FEED_SCHEMA, LAYOFFS_SCHEMA
from tableprep.session import new_run_dir
from tableprep.sources.tables import register_view, table_path, write_version
from tableprep.streaming.io import BatchLog, read_stream, run_to_completion

LATE_AFTER_DAYS = 30
# Weekly windows start on Monday 00:00 UTC: the epoch (1970-01-01) was a Thursday, four days
# before a Monday.
WEEK = "7 days"
WEEK_START_OFFSET = "4 days"

MONTHLY_SCHEMA = StructType([StructField("Yr", IntegerType()), StructField("Mnth", IntegerType()),
                             StructField("reports", LongType()), StructField("TtlLayoffs", LongType())])
COMPANY_SCHEMA = StructType([StructField("company", StringType()), StructField("reports", LongType()),
                             StructField("ttl_laid_off", LongType()), StructField("last_received", TimestampType())])
WEEKLY_SCHEMA = StructType([StructField("week_start", TimestampType()), StructField("reports", LongType()),
                            StructField("ttl_laid_off", LongType())])
LATE_SCHEMA = StructType([StructField("feed_id", LongType()), StructField("received_at", TimestampType()),
                          StructField("date", DateType()), StructField("lag_days", IntegerType())])
PEAK_SCHEMA = StructType([StructField("slot", IntegerType()), StructField("Yr", IntegerType()),
                          StructField("Mnth", IntegerType()), StructField("TtlLayoffs", LongType())])


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream, declared schema, one row per feed_id (redeliveries dropped)."""
    stream = read_stream(spark, table_path(source_dir, "layoff_feed"), LAYOFF_FEED_SCHEMA, files_per_batch)
    return stream.dropDuplicates(["feed_id"])


def utc_date(ts_col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def _run_logged(df: DataFrame, run: str, name: str, log: BatchLog, mode: str = "update", on_batch=None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    query = (df.writeStream.outputMode(mode).foreachBatch(handle)
             .option("checkpointLocation", f"{run}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    run_to_completion(query)


# --- landing --------------------------------------------------------------------------------

def land_feed(spark: SparkSession, source_dir: str, run: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each feed_id once to the raw landing table (exactly-once Parquet file sink)."""
    path = f"{run}/feed_landing"
    query = (feed_stream(spark, source_dir, files_per_batch).writeStream.format("parquet")
             .option("checkpointLocation", f"{run}/checkpoints/feed_landing")
             .outputMode("append").trigger(availableNow=True).start(path))
    run_to_completion(query)
    return spark.read.schema(LAYOFF_FEED_SCHEMA).parquet(path)


def feed_dedup_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Exactly-once landing of the feed: one row per feed_id, all columns unchanged."""
    return land_feed(spark, source_dir, new_run_dir(spark, "feed_dedup_stream", run_dir), files_per_batch)


# --- running aggregates -----------------------------------------------------------------------

def _monthly(stream: DataFrame) -> DataFrame:
    dated = stream.where(F.col("date").isNotNull())
    return dated.groupBy(F.year("date").alias("Yr"), F.month("date").alias("Mnth")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("total_laid_off").alias("TtlLayoffs"))


def _peak_of(monthly: DataFrame) -> DataFrame:
    order = [F.col("TtlLayoffs").desc_nulls_last(), F.col("Yr").asc(), F.col("Mnth").asc()]
    return top_k(monthly, order, 1).select("Yr", "Mnth", "TtlLayoffs")


def feed_monthly_totals_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running monthly totals by layoff date; late reports count in their own month."""
    run = new_run_dir(spark, "feed_monthly_totals_stream", run_dir)
    log = BatchLog(f"{run}/monthly_totals")
    _run_logged(_monthly(feed_stream(spark, source_dir, files_per_batch)), run, "monthly_totals", log)
    return log.current(spark, MONTHLY_SCHEMA, ["Yr", "Mnth"])


def feed_peak_month_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """The peak month kept current: after each micro-batch the peak is recomputed from the
    running monthly totals (one row per month, so the recomputation is small) and logged."""
    run = new_run_dir(spark, "feed_peak_month_stream", run_dir)
    totals = BatchLog(f"{run}/monthly_totals")
    peaks = BatchLog(f"{run}/peak_month")

    def refresh(session: SparkSession, batch_id: int) -> None:
        peak = _peak_of(totals.current(session, MONTHLY_SCHEMA, ["Yr", "Mnth"]))
        peaks.write(peak.select(F.lit(0).alias("slot"), "Yr", "Mnth", "TtlLayoffs"), batch_id)

    _run_logged(_monthly(feed_stream(spark, source_dir, files_per_batch)), run, "monthly_totals", totals,
                on_batch=refresh)
    return peaks.current(spark, PEAK_SCHEMA, ["slot"]).where(F.col("Yr").isNotNull()).select(
        "Yr", "Mnth", "TtlLayoffs")


def feed_company_totals_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running per-company reports, layoffs and last arrival (company trimmed, blanks skipped)."""
    run = new_run_dir(spark, "feed_company_totals_stream", run_dir)
    log = BatchLog(f"{run}/company_totals")
    stream = feed_stream(spark, source_dir, files_per_batch).withColumn("company", trim_spaces("company"))
    agg = (stream.where(F.col("company").isNotNull() & (F.col("company") != ""))
           .groupBy("company").agg(F.count(F.lit(1)).alias("reports"),
                                   F.sum("total_laid_off").alias("ttl_laid_off"),
                                   F.max("received_at").alias("last_received")))
    _run_logged(agg, run, "company_totals", log)
    return log.current(spark, COMPANY_SCHEMA, ["company"])


def feed_weekly_arrivals(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Reports and layoffs received per Monday-to-Sunday UTC week (tumbling windows)."""
    run = new_run_dir(spark, "feed_weekly_arrivals", run_dir)
    log = BatchLog(f"{run}/weekly_arrivals")
    stream = feed_stream(spark, source_dir, files_per_batch)
    agg = (stream.groupBy(F.window("received_at", WEEK, WEEK, WEEK_START_OFFSET).alias("w"))
           .agg(F.count(F.lit(1)).alias("reports"), F.sum("total_laid_off").alias("ttl_laid_off"))
           .select(F.col("w.start").alias("week_start"), "reports", "ttl_laid_off"))
    _run_logged(agg, run, "weekly_arrivals", log)
    return log.current(spark, WEEKLY_SCHEMA, ["week_start"])


# --- routing ----------------------------------------------------------------------------------

def feed_late_reports(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Quarantine reports arriving more than 30 days after the layoff date (UTC dates); on-time
    reports go on to the staging log. Returns the quarantine table."""
    run = new_run_dir(spark, "feed_late_reports", run_dir)
    quarantine = BatchLog(f"{run}/late_reports")
    on_time = BatchLog(f"{run}/on_time_reports")
    lag = F.datediff(utc_date("received_at"), F.col("date"))
    stream = feed_stream(spark, source_dir, files_per_batch).withColumn("lag_days", lag)
    is_late = F.col("date").isNotNull() & (F.col("lag_days") > LATE_AFTER_DAYS)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine.write(batch.where(is_late).select(*LATE_SCHEMA.fieldNames()), batch_id)
            on_time.write(batch.where(~is_late).drop("lag_days"), batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(route).option("checkpointLocation", f"{run}/checkpoints/late")
             .trigger(availableNow=True).start())
    run_to_completion(query)
    return quarantine.read_all(spark, LATE_SCHEMA).drop("batch_id")


# --- continuous cleaning ----------------------------------------------------------------------

DONOR_SCHEMA = StructType([StructField("company", StringType()), StructField("location", StringType()),
                           StructField("donor", StringType())])


def layoffs_feed_stream_clean(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Clean the feed continuously; the staging table equals a batch clean of all arrivals.

    Stage 1 streams each distinct trimmed round once (streaming dedup on all nine columns, which
    also drops redelivered feed_ids) through the respelling rules into the ``staged`` file sink.
    Stage 2 streams the staged rows into a running minimum industry per (company, location).
    The staging table joins the staged rows with the current donors, so a donor that arrives
    late also fills earlier rows; it is written as ``layoffs_staging`` and registered as a view.
    """
    run = new_run_dir(spark, "layoffs_feed_stream_clean", run_dir)
    staged_path = f"{run}/staged"
    raw = read_stream(spark, table_path(source_dir, "layoff_feed"), LAYOFF_FEED_SCHEMA, files_per_batch)
    distinct = trim_strings(raw.select(*LAYOFF_COLUMNS)).dropDuplicates(LAYOFF_COLUMNS)
    query = (respell(distinct).writeStream.format("parquet")
             .option("checkpointLocation", f"{run}/checkpoints/staged")
             .outputMode("append").trigger(availableNow=True).start(staged_path))
    run_to_completion(query)

    donors = BatchLog(f"{run}/industry_donors")
    staged_stream = read_stream(spark, staged_path, LAYOFFS_SCHEMA)
    valid = (F.col("industry").isNotNull() & (F.trim("industry") != "")
             & F.col("company").isNotNull() & F.col("location").isNotNull())
    donor_agg = staged_stream.where(valid).groupBy("company", "location").agg(F.min("industry").alias("donor"))
    _run_logged(donor_agg, run, "industry_donors", donors)

    staged = spark.read.schema(LAYOFFS_SCHEMA).parquet(staged_path)
    current = donors.current(spark, DONOR_SCHEMA, ["company", "location"])
    cleaned = drop_unreported(fill_industry_with(staged, current)).select(*LAYOFF_COLUMNS)
    return register_view(write_version(cleaned, f"{run}/layoffs_staging"), "layoffs_staging")


def fill_industry_with(staged: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill a missing industry from a precomputed donor table (company, location, donor)."""
    needs = ((F.col("industry").isNull() | (F.trim("industry") == ""))
             & F.col("company").isNotNull() & F.col("location").isNotNull())
    keep = staged.where(~needs)
    filled = (staged.where(needs).join(donors, ["company", "location"], "left")
              .withColumn("industry", F.coalesce("donor", "industry")).drop("donor"))
    return keep.unionByName(filled.select(*staged.columns))

