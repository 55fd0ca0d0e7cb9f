"""CSV exchange files that keep NULL and blank apart and keep text padding.

Spark's CSV defaults merge NULL with '' and trim padding on write. Here NULL is written as an
explicit marker, every text value is quoted (so '' is written as a quoted empty field and read
back as ''), and whitespace is kept on both sides. Text equal to the marker itself reads back
as NULL; pick a marker that the data does not use. Line breaks inside text are kept, which means
that a file is read by one task; ``write_csv`` therefore bounds the rows of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableprep.sources.tables import write_table

NULL_MARKER = "NULL"
ROWS_PER_FILE = 500_000


def _options(null_value: str) -> dict[str, str]:
    return {
        "header": "true",
        "nullValue": null_value,
        "emptyValue": "",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def write_csv(df: DataFrame, path: str, null_value: str = NULL_MARKER) -> str:
    """Write ``df`` as a CSV folder with a header; fails if ``path`` exists."""
    (df.write.mode("errorifexists").options(**_options(null_value))
       .option("quoteAll", "true").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, null_value: str = NULL_MARKER) -> DataFrame:
    """Read a CSV folder with a declared schema; a row that does not parse fails the read.

    Spark parses only the columns that a query uses; ``land_csv`` checks all of them.
    """
    return (spark.read.schema(schema).options(**_options(null_value))
            .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))


def land_csv(spark: SparkSession, path: str, schema: StructType, table: str, null_value: str = NULL_MARKER) -> DataFrame:
    """Load a CSV folder into the new table folder ``table`` and return that table.

    Every column of every row is parsed, so a malformed value anywhere fails the load, and the
    table then stays without a completed write.
    """
    return write_table(read_csv(spark, path, schema, null_value), table)


def land_csv_setting_aside(spark: SparkSession, path: str, schema: StructType, run: str, null_value: str = NULL_MARKER) -> tuple[DataFrame, DataFrame]:
    """Load the sound records of a CSV folder although others are malformed.

    A record is bad if its number of fields differs from the schema's or a value does not fit its column's
    type. Sound records become table ``loaded`` in the folder ``run``. Bad ones become table ``set_aside``,
    with their text as it stands in the file (``bad_record``) and that file (``source_file``). Both tables
    are returned; together they have one row per record. A header whose names differ from the schema's
    fails the load.
    """
    with_text = StructType([*schema.fields, StructField("bad_record", StringType())])
    read = (spark.read.schema(with_text).options(**_options(null_value)).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "bad_record").option("enforceSchema", "false").csv(path))
    # Spark parses only the columns that a query uses, so all of them are written before records are told apart.
    parsed = write_table(read.select("*", F.col("_metadata.file_path").alias("source_file")), f"{run}/parsed")
    loaded = write_table(parsed.where("bad_record IS NULL").select(*schema.fieldNames()), f"{run}/loaded")
    return loaded, write_table(parsed.where("bad_record IS NOT NULL").select("bad_record", "source_file"), f"{run}/set_aside")
