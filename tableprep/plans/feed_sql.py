"""Reference SQL (DuckDB dialect) for the feed merge, over views layoffs and layoff_feed."""

from tableprep.plans.layoffs_sql import clean_sql
from tableprep.schemas import LAYOFF_COLUMNS

_COLS = ", ".join(LAYOFF_COLUMNS)

FEED_REPORTS_SQL = "SELECT DISTINCT * FROM layoff_feed"

LAYOFFS_FEED_MERGE_SQL = clean_sql(
    f"(SELECT {_COLS} FROM layoffs UNION ALL SELECT {_COLS} FROM ({FEED_REPORTS_SQL}) AS f) AS src")

_DATED = "FROM (SELECT DISTINCT * FROM layoff_feed) AS f WHERE date IS NOT NULL"

FEED_DEDUP_STREAM_SQL = FEED_REPORTS_SQL

FEED_MONTHLY_TOTALS_STREAM_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS Yr, CAST(month(date) AS INTEGER) AS Mnth, count(*) AS reports,
       CAST(sum(total_laid_off) AS BIGINT) AS TtlLayoffs {_DATED} GROUP BY 1, 2
"""

FEED_PEAK_MONTH_STREAM_SQL = f"""
SELECT * FROM ({FEED_MONTHLY_TOTALS_STREAM_SQL}) AS m
ORDER BY TtlLayoffs DESC NULLS LAST, Yr, Mnth LIMIT 1
"""
FEED_PEAK_MONTH_STREAM_SQL = f"SELECT Yr, Mnth, TtlLayoffs FROM ({FEED_PEAK_MONTH_STREAM_SQL}) AS p"

FEED_COMPANY_TOTALS_STREAM_SQL = """
SELECT trim(company, ' ') AS company, count(*) AS reports, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off,
       max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM layoff_feed) AS f
WHERE company IS NOT NULL AND trim(company, ' ') <> '' GROUP BY 1
"""

FEED_LATE_REPORTS_SQL = """
SELECT feed_id, received_at, date, lag_days FROM (
  SELECT *, CAST(date_diff('day', date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
  FROM (SELECT DISTINCT * FROM layoff_feed) AS f) AS l
WHERE date IS NOT NULL AND lag_days > 30
"""

FEED_WEEKLY_ARRIVALS_SQL = """
SELECT timezone('UTC', date_trunc('week', timezone('UTC', received_at))) AS week_start, count(*) AS reports,
       CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off
FROM (SELECT DISTINCT * FROM layoff_feed) AS f GROUP BY 1
"""

FEED_COMPANY_BURSTS_SQL = """
WITH d AS (
  SELECT trim(company, ' ') AS company, date, count(*) AS n, sum(total_laid_off) AS t
  FROM (SELECT DISTINCT * FROM layoff_feed) AS f
  WHERE company IS NOT NULL AND trim(company, ' ') <> '' AND date IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY company ORDER BY date) <= 14 THEN 0 ELSE 1 END AS starts
  FROM d),
b AS (SELECT *, sum(starts) OVER (PARTITION BY company ORDER BY date ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT company, min(date) AS burst_start, max(date) AS burst_end, CAST(sum(n) AS BIGINT) AS reports,
       CAST(sum(t) AS BIGINT) AS ttl_laid_off
FROM b GROUP BY company, burst
"""

LAYOFFS_FEED_STREAM_CLEAN_SQL = clean_sql("(SELECT DISTINCT * FROM layoff_feed) AS f")
