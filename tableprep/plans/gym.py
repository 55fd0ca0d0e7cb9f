"""Member ETL: raw gym members to MemberData and the dim_Days, dim_Lessons and dim_Drinks flag
tables, with declared constraints checked before loading.

All four targets are projections of the same raw row, so each is one scan and one projection
with no shuffle. Packed lists ('Mon, Wed, Sat') become flags by case-insensitive substring
tests, so 'HIT' is also found inside 'white' but not inside 'HIIT'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.bins import bin_ranges
from tableprep.functions.text import contains_ci
from tableprep.functions.timeofday import format_hhmm, hour_bin
from tableprep.operators.constraints import (
    TableSpec, cast_to_declared, check_columns, check_primary_key, count_load_violations, in_range, max_length,
    not_null, tag_violations,
)
from tableprep.schemas import GYM_SCHEMA
from tableprep.session import new_run_dir
from tableprep.sources.tables import read_table, stage_copy, write_table

# Age bands (inclusive bounds, first match wins); any other age, NULL included, is the default.
AGE_BANDS = [(None, 18, "12 to 18"), (19, 29, "19 to 29"), (30, 39, "30 to 39"), (40, 49, "40 to 49")]
AGE_BAND_DEFAULT = "50 and over"

# Weekday flags and the token each one looks for in the packed day list.
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Group-lesson flags; each looks for its own name in the packed lesson list.
LESSONS = ["BodyBalance", "BodyPump", "HIT", "Kickboxen", "LesMiles", "Pilates", "Running",
           "Spinning", "XCore", "Yoga", "Zumba"]
# Drink flags and the token each one looks for in the packed drink list.
DRINKS = {
    "BerryBoost": "berry_boost",
    "BlackCurrant": "black_currant",
    "CoconutPineapple": "coconut_pineapple",
    "Lemon": "lemon",
    "Orange": "orange",
    "PassionFruit": "passion_fruit",
}

MEMBER_DATA_TYPES = {
    "ID": "bigint", "gender": "string", "birthday": "date", "age": "smallint", "age_bin": "string",
    "subscription_type": "string", "visits_per_week": "smallint", "attend_group_lesson": "boolean",
    "avg_time_check_in": "string", "avg_in_bin": "int", "avg_time_check_out": "string", "avg_out_bin": "int",
    "avg_workout_time": "int", "drink_subscription": "boolean", "personal_training": "boolean",
    "trainer": "string", "uses_sauna": "boolean",
}
MEMBER_DATA_COLUMNS = list(MEMBER_DATA_TYPES)

MEMBER_DATA = TableSpec(
    "MemberData", MEMBER_DATA_TYPES, ["ID"],
    not_null("ID", "gender", "birthday", "age", "age_bin", "subscription_type")
    + max_length(50, "gender", "age_bin", "subscription_type", "trainer")
    + max_length(8, "avg_time_check_in", "avg_time_check_out")
    + in_range(0, 255, "age", "visits_per_week"),
)
DIM_DAYS = TableSpec("dim_Days", {"ID": "bigint", "Visits": "smallint"} | dict.fromkeys(DAYS, "boolean"), ["ID"],
                     not_null("ID") + in_range(0, 255, "Visits"))
DIM_LESSONS = TableSpec("dim_Lessons", {"ID": "bigint"} | dict.fromkeys(LESSONS, "boolean"), ["ID"], not_null("ID"))
DIM_DRINKS = TableSpec("dim_Drinks", {"ID": "bigint", "fav_drink": "string"} | dict.fromkeys(DRINKS, "boolean"), ["ID"],
                       not_null("ID") + max_length(255, "fav_drink"))
TARGETS = [MEMBER_DATA, DIM_DAYS, DIM_LESSONS, DIM_DRINKS]


def load_gym(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw member export, read with its declared seventeen-column schema."""
    return read_table(spark, source_dir, "gym", GYM_SCHEMA)


def member_expressions() -> dict:
    """MemberData columns (name -> expression) over a raw member row."""
    return {
        "ID": F.col("id"),
        "gender": F.col("gender"),
        "birthday": F.col("birthday"),
        "age": F.col("Age"),
        "age_bin": bin_ranges("Age", AGE_BANDS, AGE_BAND_DEFAULT),
        "subscription_type": F.col("abonoment_type"),
        "visits_per_week": F.col("visit_per_week"),
        "attend_group_lesson": F.col("attend_group_lesson"),
        "avg_time_check_in": format_hhmm("avg_time_check_in"),
        "avg_in_bin": hour_bin("avg_time_check_in"),
        "avg_time_check_out": format_hhmm("avg_time_check_out"),
        "avg_out_bin": hour_bin("avg_time_check_out"),
        "avg_workout_time": F.col("avg_time_in_gym"),
        "drink_subscription": F.col("drink_abo"),
        "personal_training": F.col("personal_training"),
        "trainer": F.col("name_personal_trainer"),
        "uses_sauna": F.col("uses_sauna"),
    }


def member_columns() -> list:
    """MemberData columns as aliased expressions over a raw member row."""
    return [expr.alias(name) for name, expr in member_expressions().items()]


def day_flags() -> list:
    return [contains_ci("days_per_week", d).alias(d) for d in DAYS]


def lesson_flags() -> list:
    return [contains_ci("fav_group_lesson", name).alias(name) for name in LESSONS]


def drink_flags() -> list:
    return [contains_ci("fav_drink", token).alias(name) for name, token in DRINKS.items()]


def build_member_data(gym: DataFrame, *keep: str) -> DataFrame:
    """MemberData: one row per raw row, renamed columns, age band, HH:mm times and hour bins."""
    return gym.select(*keep, *member_columns())


def build_dim_days(gym: DataFrame, *keep: str) -> DataFrame:
    """dim_Days: weekly visits as stated and seven weekday flags."""
    return gym.select(*keep, F.col("id").alias("ID"), F.col("visit_per_week").alias("Visits"), *day_flags())


def build_dim_lessons(gym: DataFrame, *keep: str) -> DataFrame:
    """dim_Lessons: eleven group-lesson flags."""
    return gym.select(*keep, F.col("id").alias("ID"), *lesson_flags())


def build_dim_drinks(gym: DataFrame, *keep: str) -> DataFrame:
    """dim_Drinks: the raw drink list and six drink flags."""
    return gym.select(*keep, F.col("id").alias("ID"), F.col("fav_drink"), *drink_flags())


#: How each table is built from raw member rows; further columns of the rows can be kept in front.
BUILDERS = {
    "MemberData": build_member_data,
    "dim_Days": build_dim_days,
    "dim_Lessons": build_dim_lessons,
    "dim_Drinks": build_dim_drinks,
}


def build_member_wide(gym: DataFrame) -> DataFrame:
    """MemberData, day, lesson and drink columns side by side for each raw row.

    All four tables are keyed by the member id and derived from the same raw row, so joining
    them on the id is the same as projecting them together: one scan, no shuffle.
    """
    return gym.select(*member_columns(), *day_flags(), *lesson_flags(), F.col("fav_drink"), *drink_flags())


def unique_members(gym: DataFrame) -> DataFrame:
    """Raw rows whose id is non-NULL and held by exactly one row.

    The id counts are a partial aggregate; the semi join lets adaptive execution split a hot id.
    """
    once = (gym.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == 1).select("id"))
    return gym.join(once, "id", "left_semi")


# --- loads ---------------------------------------------------------------------------------

def load_all_or_nothing(gym_copy: DataFrame, run: str) -> list[tuple]:
    """Validate each target table in full; write it only when every row passes.

    Returns (table_name, rows_offered, accepted, rows_written) per table.
    """
    results = []
    for spec in TARGETS:
        rows = cast_to_declared(BUILDERS[spec.name](gym_copy), spec)
        counts = count_load_violations(rows, spec)
        accepted = counts["key_rows"] == 0 and counts["rule_rows"] == 0
        if accepted:
            write_table(rows, f"{run}/{spec.name}")
        results.append((spec.name, counts["rows_offered"], accepted,
                        counts["rows_offered"] if accepted else 0))
    return results


def load_with_quarantine(gym_copy: DataFrame, run: str) -> list[tuple]:
    """Write each table's valid rows and set aside every invalid row with the rule it breaks.

    Rows with a NULL id, an id offered more than once, or a broken column rule go to table
    ``quarantine`` (table_name, rule_broken and the row as JSON). Returns (table_name,
    rows_written, rows_quarantined) per table.
    """
    results = []
    for spec in TARGETS:
        rows = cast_to_declared(BUILDERS[spec.name](gym_copy), spec)
        tagged = write_table(tag_violations(rows, spec), f"{run}/checked/{spec.name}")
        write_table(tagged.where(F.col("rule_broken").isNull()).select(*spec.columns), f"{run}/{spec.name}")
        write_table(
            tagged.where(F.col("rule_broken").isNotNull()).select(
                F.lit(spec.name).alias("table_name"), "rule_broken",
                F.to_json(F.struct(*spec.columns)).alias("row_json")),
            f"{run}/quarantine/{spec.name}")
        counts = tagged.agg(F.count_if(F.col("rule_broken").isNull()), F.count("rule_broken")).first()
        results.append((spec.name, *counts))
    return results


# --- jobs: (spark, source_dir) -> DataFrame ---------------------------------------------

def _written(spark: SparkSession, source_dir: str, table: str, build) -> DataFrame:
    """Build ``table`` from a copy of the raw members, write it and return it read back."""
    run = new_run_dir(spark, table)
    copy = stage_copy(load_gym(spark, source_dir), f"{run}/gym_copy")
    return write_table(build(copy), f"{run}/{table}")


def gym_member_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """MemberData rows from the raw members, one per raw row."""
    return _written(spark, source_dir, "MemberData", build_member_data)


def gym_dim_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_Days rows: weekly visits and weekday flags."""
    return _written(spark, source_dir, "dim_Days", build_dim_days)


def gym_dim_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_Lessons rows: group-lesson flags."""
    return _written(spark, source_dir, "dim_Lessons", build_dim_lessons)


def gym_dim_drinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_Drinks rows: the drink list and drink flags."""
    return _written(spark, source_dir, "dim_Drinks", build_dim_drinks)


def gym_member_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per member with a unique, non-NULL id: all four tables side by side."""
    return build_member_wide(unique_members(load_gym(spark, source_dir)))


def gym_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member ids that are NULL or repeated, with the number of rows holding each."""
    return (check_primary_key(load_gym(spark, source_dir), ["id"])
            .select(F.col("id").alias("ID"), "n_rows"))


def gym_column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of MemberData breaking each declared column rule (14 rules, zeros included)."""
    return check_columns(gym_member_data(spark, source_dir), MEMBER_DATA.rules)


def gym_etl_load(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole member ETL with enforced constraints.

    Snapshots the raw members as ``gym_copy`` and builds the four tables from the copy only.
    Each table is validated in full first (key and column rules) and written only if every row
    passes, so a table loads completely or not at all. Returns one summary row per table.
    """
    run = new_run_dir(spark, "gym_etl_load", run_dir)
    gym_copy = stage_copy(load_gym(spark, source_dir), f"{run}/gym_copy")
    summary = load_all_or_nothing(gym_copy, run)
    return spark.createDataFrame(
        summary, "table_name string, rows_offered bigint, accepted boolean, rows_written bigint")


def gym_load_quarantine(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Member ETL that writes the valid rows and quarantines the invalid ones with a reason."""
    run = new_run_dir(spark, "gym_load_quarantine", run_dir)
    gym_copy = stage_copy(load_gym(spark, source_dir), f"{run}/gym_copy")
    summary = load_with_quarantine(gym_copy, run)
    return spark.createDataFrame(summary, "table_name string, rows_written bigint, rows_quarantined bigint")
