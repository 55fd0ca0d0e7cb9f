"""Reference SQL (DuckDB dialect) for the layoff analyses and audits.

Each constant states what one job returns over the raw view ``layoffs``; the tests compare it
with the Spark job. Approximate and sampled results have no constant here: the tests check
their error bounds against exact counts instead.
"""

from tableprep.plans.layoffs_sql import (
    LAYOFFS_CLEAN_SQL, LAYOFFS_FILL_INDUSTRY_SQL, LAYOFFS_STAGED_SQL, LAYOFFS_TRIMMED_SQL,
)

_CLEAN = f"({LAYOFFS_CLEAN_SQL}) AS c"
_REPORTED = "total_laid_off IS NOT NULL AND total_laid_off <> 0"
_YM = "CAST(year(date) AS INTEGER) AS Yr, CAST(month(date) AS INTEGER) AS Mnth"

MONTHLY_LAYOFFS_SQL = f"""
SELECT {_YM}, count(*) AS rounds, count(*) FILTER (WHERE {_REPORTED}) AS reported_rounds,
       CAST(sum(total_laid_off) AS BIGINT) AS TtlLayoffs, sum(funds_raised_millions) AS funds
FROM {_CLEAN} WHERE date IS NOT NULL GROUP BY 1, 2
"""

YEARLY_PEAK_MONTH_SQL = f"""
SELECT Yr, Mnth, TtlLayoffs FROM (
  SELECT *, row_number() OVER (PARTITION BY Yr ORDER BY TtlLayoffs DESC NULLS LAST, Mnth) AS rn
  FROM (SELECT {_YM}, CAST(sum(total_laid_off) AS BIGINT) AS TtlLayoffs FROM {_CLEAN}
        WHERE date IS NOT NULL GROUP BY 1, 2) AS m) AS r
WHERE rn = 1
"""

PEAK_MONTH_BY_COUNTRY_SQL = f"""
SELECT country, Yr, Mnth, TtlLayoffs FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY TtlLayoffs DESC NULLS LAST, Yr, Mnth) AS rn
  FROM (SELECT country, {_YM}, CAST(sum(total_laid_off) AS BIGINT) AS TtlLayoffs FROM {_CLEAN}
        WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2, 3) AS m) AS r
WHERE rn = 1
"""

INDUSTRY_MONTHLY_SHARES_SQL = f"""
SELECT Yr, Mnth, industry, layoffs, month_total, 100.0 * layoffs / month_total AS share_pct FROM (
  SELECT Yr, Mnth, industry, layoffs, sum(layoffs) OVER (PARTITION BY Yr, Mnth) AS month_total FROM (
    SELECT {_YM}, industry, CAST(sum(total_laid_off) AS BIGINT) AS layoffs FROM {_CLEAN}
    WHERE date IS NOT NULL AND {_REPORTED} GROUP BY 1, 2, 3) AS g) AS t
"""

COUNTRY_TOTALS_SQL = f"""
SELECT country, rounds, ttl_laid_off, funds,
       100.0 * ttl_laid_off / NULLIF(sum(ttl_laid_off) OVER (), 0) AS share_pct FROM (
  SELECT country, count(*) AS rounds, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off,
         sum(funds_raised_millions) AS funds FROM {_CLEAN} GROUP BY country) AS g
"""

COUNTRY_INDUSTRY_MATRIX_SQL = f"""
SELECT country, industry, rounds, ttl_laid_off,
       100.0 * ttl_laid_off / NULLIF(sum(ttl_laid_off) OVER (PARTITION BY country), 0) AS share_of_country_pct FROM (
  SELECT country, industry, count(*) AS rounds, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off
  FROM {_CLEAN} GROUP BY country, industry) AS g
"""

STAGE_TOTALS_SQL = f"""
SELECT stage, count(*) AS rounds, count(DISTINCT company) AS companies,
       CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off FROM {_CLEAN} GROUP BY stage
"""

COMPANY_LAYOFF_HISTORY_SQL = f"""
SELECT company, count(*) AS rounds, count(date) AS dated_rounds, min(date) AS first_date,
       max(date) AS last_date, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off,
       max(total_laid_off) AS max_round, sum(funds_raised_millions) AS ttl_funds
FROM {_CLEAN} WHERE company IS NOT NULL GROUP BY company
"""

TOP_COMPANIES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(company_rank AS INTEGER) AS company_rank, company, ttl_laid_off FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY ttl_laid_off DESC, company ASC NULLS FIRST) AS company_rank
  FROM (SELECT country, company, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off FROM {_CLEAN}
        WHERE {_REPORTED} AND country IS NOT NULL GROUP BY country, company) AS g) AS r
WHERE company_rank <= 3
"""

INDUSTRY_LEADERS_BY_COMPANY_SQL = f"""
WITH g AS (SELECT industry, company, CAST(sum(total_laid_off) AS BIGINT) AS company_layoffs FROM {_CLEAN}
           WHERE {_REPORTED} AND industry IS NOT NULL GROUP BY industry, company)
SELECT industry, company, company_layoffs, industry_layoffs FROM (
  SELECT *, max(company_layoffs) OVER (PARTITION BY industry) AS m,
         CAST(sum(company_layoffs) OVER (PARTITION BY industry) AS BIGINT) AS industry_layoffs FROM g) AS t
WHERE company_layoffs = m
"""

INDUSTRY_YEAR_TOTALS_SQL = f"""
WITH g AS (SELECT industry, CAST(year(date) AS INTEGER) AS Yr, CAST(sum(total_laid_off) AS BIGINT) AS ttl_laid_off
           FROM {_CLEAN} WHERE date IS NOT NULL AND {_REPORTED} GROUP BY 1, 2)
SELECT a.industry, a.Yr, a.ttl_laid_off, b.ttl_laid_off AS prev_total,
       100.0 * (a.ttl_laid_off - b.ttl_laid_off) / NULLIF(b.ttl_laid_off, 0) AS change_pct
FROM g a LEFT JOIN g b ON a.industry IS NOT DISTINCT FROM b.industry AND b.Yr = a.Yr - 1
"""

COMPANY_RUNNING_TOTALS_SQL = f"""
SELECT company, date, day_total,
       CAST(sum(day_total) OVER w AS BIGINT) AS running_total, CAST(sum(n) OVER w AS BIGINT) AS rounds_to_date
FROM (SELECT company, date, CAST(sum(total_laid_off) AS BIGINT) AS day_total, count(*) AS n FROM {_CLEAN}
      WHERE company IS NOT NULL AND date IS NOT NULL AND total_laid_off IS NOT NULL GROUP BY company, date) AS d
WINDOW w AS (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INDUSTRY_FILL_BY_COMPANY_SQL = f"""
WITH f AS ({LAYOFFS_FILL_INDUSTRY_SQL}),
donors AS (SELECT company, min(industry) AS donor FROM f
           WHERE industry IS NOT NULL AND trim(industry, ' ') <> '' AND company IS NOT NULL GROUP BY company)
SELECT f.company, f.location,
       CASE WHEN (f.industry IS NULL OR trim(f.industry, ' ') = '') AND d.donor IS NOT NULL
            THEN d.donor ELSE f.industry END AS industry,
       f.total_laid_off, f.percentage_laid_off, f.date, f.stage, f.country, f.funds_raised_millions
FROM f LEFT JOIN donors d ON f.company = d.company
"""

_UNIQUE_TRIMMED = f"(SELECT DISTINCT * FROM ({LAYOFFS_TRIMMED_SQL}) AS t) AS u"

LAYOFFS_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM {_UNIQUE_TRIMMED} GROUP BY {c}"
    for c in ["company", "location", "industry", "country"])

LAYOFFS_DUPLICATE_ROWS_SQL = f"""
SELECT *, count(*) AS copies FROM ({LAYOFFS_TRIMMED_SQL}) AS t
GROUP BY ALL HAVING count(*) > 1
"""

_TEXT = ["company", "location", "industry", "percentage_laid_off", "stage", "country"]
_ALL = ["company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage", "country",
        "funds_raised_millions"]

LAYOFFS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in _TEXT else "CAST(NULL AS BIGINT)")
    + f" AS n_blank, count(DISTINCT {c}) AS n_distinct FROM layoffs"
    for c in _ALL)

_WS = r"[\s\x0B\x{85}\pZ]+"

COMPANY_SPELLING_VARIANTS_SQL = f"""
WITH v AS (SELECT company, count(*) AS n,
                  regexp_replace(regexp_replace(lower(company), '{_WS}', ' ', 'g'), '^ | $', '', 'g') AS fold
           FROM layoffs WHERE company IS NOT NULL GROUP BY company)
SELECT fold, list_sort(list(company)) AS spellings, sum(n) AS rows FROM v
WHERE fold <> '' GROUP BY fold HAVING count(*) >= 2
"""
