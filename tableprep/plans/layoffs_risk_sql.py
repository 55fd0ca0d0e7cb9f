"""Reference SQL (DuckDB dialect) for the repeat risk and for cleaning regardless of case."""

from tableprep.plans.layoffs_sql import LAYOFFS_CLEAN_SQL, trimmed_sql, _REPORTED_ROUND, _RESPELL_SELECT

LAYOFF_REPEAT_RISK_SQL = f"""
WITH named AS (SELECT DISTINCT company, stage, date FROM ({LAYOFFS_CLEAN_SQL}) AS c WHERE company <> '' AND date IS NOT NULL),
spells AS (
  SELECT stage, (SELECT min(o.date) FROM named o WHERE o.company = n.company AND o.date > n.date) AS next, date FROM named n),
lasting AS (SELECT stage, next IS NOT NULL AS ended, coalesce(next, (SELECT max(date) FROM named)) - date AS days FROM spells),
ends AS (
  SELECT e.stage, e.days, e.n AS e, (SELECT count(*) FROM lasting l WHERE l.stage IS NOT DISTINCT FROM e.stage AND l.days >= e.days) AS r
  FROM (SELECT stage, days, count(*) AS n FROM lasting WHERE ended GROUP BY stage, days) AS e)
SELECT s.stage, s.spells, s.repeated,
       1 - coalesce((SELECT product(1 - e / r) FROM ends WHERE ends.stage IS NOT DISTINCT FROM s.stage AND days <= 90), 1) AS risk_90,
       1 - coalesce((SELECT product(1 - e / r) FROM ends WHERE ends.stage IS NOT DISTINCT FROM s.stage AND days <= 180), 1) AS risk_180,
       1 - coalesce((SELECT product(1 - e / r) FROM ends WHERE ends.stage IS NOT DISTINCT FROM s.stage AND days <= 365), 1) AS risk_365
FROM (SELECT stage, count(*) AS spells, count(*) FILTER (WHERE ended) AS repeated FROM lasting GROUP BY stage) AS s
"""

_TEXTS = ["company", "location", "industry", "percentage_laid_off", "stage", "country"]


def one_case_sql(source: str) -> str:
    """All rows of ``source`` with the most used spelling of each text value that differs only in case."""
    chosen = "".join(f""" LEFT JOIN (
      SELECT lower({c}) AS folded, arg_min({c}, (-n, {c})) AS chosen FROM (SELECT {c}, count(*) AS n FROM {source} GROUP BY {c}) AS u
      WHERE {c} IS NOT NULL GROUP BY lower({c})) AS s_{c} ON lower(t.{c}) = s_{c}.folded""" for c in _TEXTS)
    return (f"SELECT s_company.chosen AS company, s_location.chosen AS location, s_industry.chosen AS industry, total_laid_off, "
            f"s_percentage_laid_off.chosen AS percentage_laid_off, date, s_stage.chosen AS stage, s_country.chosen AS country, "
            f"funds_raised_millions FROM {source} AS t{chosen}")


LAYOFFS_CLEAN_NOCASE_SQL = f"""
WITH trimmed AS ({trimmed_sql()}), cased AS ({one_case_sql('trimmed')}),
spelled AS ({_RESPELL_SELECT} FROM (SELECT DISTINCT * FROM cased) AS d), staged AS ({one_case_sql('spelled')}),
donors AS (
  SELECT company, location, min(industry) AS donor FROM staged
  WHERE trim(industry, ' ') <> '' AND company IS NOT NULL AND location IS NOT NULL GROUP BY company, location)
SELECT s.company, s.location, CASE WHEN coalesce(trim(s.industry, ' '), '') = '' THEN coalesce(d.donor, s.industry) ELSE s.industry END AS industry,
       total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
FROM staged s LEFT JOIN donors d ON s.company = d.company AND s.location = d.location
WHERE {_REPORTED_ROUND}
"""
