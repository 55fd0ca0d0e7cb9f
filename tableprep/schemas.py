"""Declared schemas of the raw inputs. Jobs read with these, never by inference."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, ShortType, StringType, StructField,
    StructType, TimestampType,
)

LAYOFF_COLUMNS = [
    "company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage",
    "country", "funds_raised_millions",
]

LAYOFFS_SCHEMA = StructType([
    StructField("company", StringType()),
    StructField("location", StringType()),
    StructField("industry", StringType()),
    StructField("total_laid_off", IntegerType()),
    StructField("percentage_laid_off", StringType()),
    StructField("date", DateType()),
    StructField("stage", StringType()),
    StructField("country", StringType()),
    StructField("funds_raised_millions", DoubleType()),
])

LAYOFF_FEED_SCHEMA = StructType(
    [StructField("feed_id", LongType()), StructField("received_at", TimestampType())]
    + list(LAYOFFS_SCHEMA.fields)
)

GYM_MEMBER_FIELDS = [
    StructField("gender", StringType()),
    StructField("birthday", DateType()),
    StructField("Age", ShortType()),
    StructField("abonoment_type", StringType()),
    StructField("visit_per_week", ShortType()),
    StructField("days_per_week", StringType()),
    StructField("attend_group_lesson", BooleanType()),
    StructField("fav_group_lesson", StringType()),
    StructField("avg_time_check_in", StringType()),
    StructField("avg_time_check_out", StringType()),
    StructField("avg_time_in_gym", IntegerType()),
    StructField("drink_abo", BooleanType()),
    StructField("fav_drink", StringType()),
    StructField("personal_training", BooleanType()),
    StructField("name_personal_trainer", StringType()),
    StructField("uses_sauna", BooleanType()),
]

GYM_SCHEMA = StructType([StructField("id", LongType())] + GYM_MEMBER_FIELDS)

GYM_CHANGES_SCHEMA = StructType([
    StructField("change_id", LongType()),
    StructField("id", LongType()),
    StructField("changed_at", TimestampType()),
    StructField("op", StringType()),
] + GYM_MEMBER_FIELDS)

GYM_COLUMNS = GYM_SCHEMA.fieldNames()
GYM_MEMBER_COLUMNS = [f.name for f in GYM_MEMBER_FIELDS]
