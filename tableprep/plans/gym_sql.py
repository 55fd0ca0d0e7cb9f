"""Reference SQL (DuckDB dialect) for the member ETL tables and member reports.

Each constant states what one job returns over the raw view ``gym``; the tests run it in DuckDB
and compare with the Spark job.
"""

from itertools import combinations

from tableprep.plans.gym import DAYS, DRINKS, LESSONS

_TIME_OK = "regexp_full_match({c}, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')"


def _hhmm(c: str) -> str:
    return f"CASE WHEN {_TIME_OK.format(c=c)} THEN substr({c}, 1, 5) END"


def _bin(c: str) -> str:
    return (f"CASE WHEN {_TIME_OK.format(c=c)} THEN CAST((CAST(substr({c}, 1, 2) AS INTEGER) + "
            f"CASE WHEN CAST(substr({c}, 4, 2) AS INTEGER) >= 30 THEN 1 ELSE 0 END) % 24 + 1 AS INTEGER) END")


def _flag(c: str, token: str) -> str:
    return f"coalesce(contains(lower({c}), '{token.lower()}'), false)"


MEMBER_DATA_SELECT = f"""
SELECT id AS ID, gender, birthday, Age AS age,
       CASE WHEN Age <= 18 THEN '12 to 18' WHEN Age BETWEEN 19 AND 29 THEN '19 to 29'
            WHEN Age BETWEEN 30 AND 39 THEN '30 to 39' WHEN Age BETWEEN 40 AND 49 THEN '40 to 49'
            ELSE '50 and over' END AS age_bin,
       abonoment_type AS subscription_type, visit_per_week AS visits_per_week, attend_group_lesson,
       {_hhmm('avg_time_check_in')} AS avg_time_check_in, {_bin('avg_time_check_in')} AS avg_in_bin,
       {_hhmm('avg_time_check_out')} AS avg_time_check_out, {_bin('avg_time_check_out')} AS avg_out_bin,
       avg_time_in_gym AS avg_workout_time, drink_abo AS drink_subscription, personal_training,
       name_personal_trainer AS trainer, uses_sauna
"""

GYM_MEMBER_DATA_SQL = f"{MEMBER_DATA_SELECT} FROM gym"

GYM_DIM_DAYS_SQL = ("SELECT id AS ID, visit_per_week AS Visits, "
                    + ", ".join(f"{_flag('days_per_week', d)} AS {d}" for d in DAYS) + " FROM gym")

GYM_DIM_LESSONS_SQL = ("SELECT id AS ID, "
                       + ", ".join(f"{_flag('fav_group_lesson', n)} AS {n}" for n in LESSONS) + " FROM gym")

GYM_DIM_DRINKS_SQL = ("SELECT id AS ID, fav_drink, "
                      + ", ".join(f"{_flag('fav_drink', t)} AS {n}" for n, t in DRINKS.items()) + " FROM gym")

UNIQUE_GYM_SQL = ("SELECT * FROM gym WHERE id IN "
                  "(SELECT id FROM gym WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)")

GYM_KEY_VIOLATIONS_SQL = """
SELECT id AS ID, count(*) AS n_rows FROM gym GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

_RULES = ([(c, "not_null", f"{c} IS NULL") for c in ["ID", "gender", "birthday", "age", "age_bin", "subscription_type"]]
          + [(c, "max_length", f"length({c}) > 50") for c in ["gender", "age_bin", "subscription_type", "trainer"]]
          + [(c, "max_length", f"length({c}) > 8") for c in ["avg_time_check_in", "avg_time_check_out"]]
          + [(c, "range", f"({c} < 0 OR {c} > 255)") for c in ["age", "visits_per_week"]])

GYM_COLUMN_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS n_rows FROM ({GYM_MEMBER_DATA_SQL}) AS m"
    for c, r, cond in _RULES)

GYM_WEEKDAY_TRAFFIC_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS day, {i + 1} AS day_order, count(*) FILTER (WHERE {d}) AS members, "
    f"100.0 * count(*) FILTER (WHERE {d}) / count(*) AS share_pct FROM ({GYM_DIM_DAYS_SQL}) AS d"
    for i, d in enumerate(DAYS))

GYM_LESSON_POPULARITY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{n}' AS lesson, gender, count(*) FILTER (WHERE {_flag('fav_group_lesson', n)}) AS members "
    f"FROM gym GROUP BY gender" for n in LESSONS) + ") AS u WHERE members > 0"

GYM_DRINK_POPULARITY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS drink, count(*) FILTER (WHERE {_flag('fav_drink', t)}) AS members, "
    f"count(*) FILTER (WHERE {_flag('fav_drink', t)} AND drink_abo) AS subscribers FROM gym"
    for n, t in DRINKS.items())

GYM_HOUR_PROFILE_SQL = f"""
WITH m AS ({GYM_MEMBER_DATA_SQL}),
b AS (SELECT avg_in_bin AS hour_bin, 1 AS i, 0 AS o FROM m UNION ALL SELECT avg_out_bin, 0, 1 FROM m)
SELECT hour_bin, sum(i) AS check_ins, sum(o) AS check_outs FROM b WHERE hour_bin IS NOT NULL GROUP BY hour_bin
"""

GYM_LESSON_PAIRS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS lesson_a, '{b}' AS lesson_b, count(*) FILTER (WHERE {a} AND {b}) AS members "
    f"FROM ({GYM_DIM_LESSONS_SQL}) AS l" for a, b in combinations(sorted(LESSONS), 2)) + ") AS u WHERE members > 0"

GYM_VISIT_MISMATCH_SQL = f"""
SELECT ID, Visits, flagged_days FROM (
  SELECT ID, Visits, {' + '.join(f'CAST({d} AS INTEGER)' for d in DAYS)} AS flagged_days
  FROM ({GYM_DIM_DAYS_SQL}) AS d) AS x
WHERE Visits IS NULL OR Visits <> flagged_days
"""

_UNIQUE_WIDE = (f"{MEMBER_DATA_SELECT}, "
                + ", ".join(f"{_flag('days_per_week', d)} AS {d}" for d in DAYS) + ", "
                + ", ".join(f"{_flag('fav_group_lesson', n)} AS {n}" for n in LESSONS)
                + f" FROM ({UNIQUE_GYM_SQL}) AS g")

GYM_LESSONS_BY_AGE_BAND_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT age_bin, '{n}' AS lesson, count(*) FILTER (WHERE {n}) AS members FROM ({_UNIQUE_WIDE}) AS w GROUP BY age_bin"
    for n in LESSONS) + ") AS u WHERE members > 0"

GYM_TRAFFIC_HEATMAP_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{d}' AS day, avg_in_bin, count(*) FILTER (WHERE {d}) AS members FROM ({_UNIQUE_WIDE}) AS w "
    f"WHERE avg_in_bin IS NOT NULL GROUP BY avg_in_bin" for d in DAYS) + ") AS u WHERE members > 0"

GYM_AGE_BAND_PROFILE_SQL = f"""
SELECT age_bin, subscription_type, count(*) AS members, avg(visits_per_week) AS avg_visits,
       avg(avg_workout_time) AS avg_workout, avg(CAST(uses_sauna AS DOUBLE)) AS sauna_share
FROM ({MEMBER_DATA_SELECT} FROM ({UNIQUE_GYM_SQL}) AS g) AS m GROUP BY age_bin, subscription_type
"""

GYM_TRAINER_LOAD_SQL = f"""
SELECT trainer, count(*) AS members, avg(visits_per_week) AS avg_visits
FROM ({MEMBER_DATA_SELECT} FROM ({UNIQUE_GYM_SQL}) AS g) AS m WHERE personal_training GROUP BY trainer
"""

GYM_SUBSCRIPTION_MIX_SQL = f"""
SELECT gender, abonoment_type AS subscription_type, count(*) AS members,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share_pct
FROM ({UNIQUE_GYM_SQL}) AS g GROUP BY gender, abonoment_type
"""

GYM_MEMBER_WIDE_SQL = (f"{MEMBER_DATA_SELECT}, "
                       + ", ".join(f"{_flag('days_per_week', d)} AS {d}" for d in DAYS) + ", "
                       + ", ".join(f"{_flag('fav_group_lesson', n)} AS {n}" for n in LESSONS) + ", fav_drink, "
                       + ", ".join(f"{_flag('fav_drink', t)} AS {n}" for n, t in DRINKS.items())
                       + f" FROM ({UNIQUE_GYM_SQL}) AS g")
