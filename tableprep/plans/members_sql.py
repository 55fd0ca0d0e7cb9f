"""Reference SQL (DuckDB dialect) for the member change-log jobs, over views gym and gym_changes."""

from tableprep.plans.gym_sql import MEMBER_DATA_SELECT, UNIQUE_GYM_SQL
from tableprep.schemas import GYM_COLUMNS, GYM_MEMBER_COLUMNS

_GYM_COLS = ", ".join(GYM_COLUMNS)

GYM_CHANGES_AUDIT_SQL = """
WITH known AS (SELECT DISTINCT id FROM gym WHERE id IS NOT NULL),
unk AS (SELECT * FROM gym_changes WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM known)),
late AS (SELECT changed_at < max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS is_late FROM gym_changes),
tied AS (SELECT count(*) AS n FROM gym_changes WHERE id IS NOT NULL GROUP BY id, changed_at HAVING count(*) > 1)
SELECT 'null_id' AS category, count(*) FILTER (WHERE id IS NULL) AS n_changes FROM gym_changes
UNION ALL SELECT 'new_member', count(*) FROM unk
UNION ALL SELECT 'delete_unknown', count(*) FILTER (WHERE op = 'delete') FROM unk
UNION ALL SELECT 'late', count(*) FILTER (WHERE is_late) FROM late
UNION ALL SELECT 'tied', coalesce(sum(n), 0) FROM tied
"""

LATEST_CHANGES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
               FROM gym_changes WHERE id IS NOT NULL) AS r WHERE rn = 1
"""

CURRENT_MEMBERS_SQL = f"""
SELECT {_GYM_COLS} FROM ({UNIQUE_GYM_SQL}) AS u WHERE id NOT IN (SELECT id FROM ({LATEST_CHANGES_SQL}) AS l)
UNION ALL SELECT {_GYM_COLS} FROM ({LATEST_CHANGES_SQL}) AS l WHERE op = 'upsert'
"""

GYM_MEMBER_UPSERT_SQL = f"{MEMBER_DATA_SELECT} FROM ({CURRENT_MEMBERS_SQL}) AS cur"

_MEMBER_COLS = ", ".join(GYM_MEMBER_COLUMNS)

_VERSIONS_SQL = f"""
SELECT id, op, valid_from, change_id, {_MEMBER_COLS},
       CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to
FROM (SELECT id, 'initial' AS op, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS change_id,
             {_MEMBER_COLS} FROM ({UNIQUE_GYM_SQL}) AS u
      UNION ALL
      SELECT id, op, changed_at, change_id, {_MEMBER_COLS} FROM gym_changes WHERE id IS NOT NULL) AS v
WINDOW w AS (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST, change_id ASC NULLS FIRST)
"""

_HISTORY_MEMBER_COLUMNS = ["gender", "birthday", "age", "age_bin", "subscription_type", "visits_per_week",
                           "attend_group_lesson", "avg_time_check_in", "avg_in_bin", "avg_time_check_out",
                           "avg_out_bin", "avg_workout_time", "drink_subscription", "personal_training",
                           "trainer", "uses_sauna"]

MEMBER_HISTORY_SQL = f"""
SELECT ID, version, __op AS op, __vf AS valid_from, __vt AS valid_to,
       {", ".join(f"CASE WHEN __op <> 'delete' THEN {c} END AS {c}" for c in _HISTORY_MEMBER_COLUMNS)}
FROM ({MEMBER_DATA_SELECT}, version, op AS __op, valid_from AS __vf, valid_to AS __vt
      FROM ({_VERSIONS_SQL}) AS v) AS m
"""
