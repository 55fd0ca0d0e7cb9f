"""CSV files with malformed records, made up for the test."""

from tableprep.sources.csv import land_csv_setting_aside
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SCHEMA = StructType([StructField("n", IntegerType()), StructField("name", StringType())])


def test_bad_records_keep_their_text_and_file(spark, tmp_path, scratch):
    (tmp_path / "a.csv").write_text('n,name\n"1","two\nlines"\nfive,"word"\n"2",""\n"3",NULL\n')
    (tmp_path / "b.csv").write_text('n,name\n"4"\n"5"," x "\n"6","y","z"\n')
    (tmp_path / "c.csv").write_text("n,name\n")
    loaded, bad = land_csv_setting_aside(spark, str(tmp_path), SCHEMA, scratch + "/run")
    assert sorted(map(tuple, loaded.collect())) == [(1, "two\nlines"), (2, ""), (3, None), (5, " x ")]
    assert sorted((r.bad_record, r.source_file.rsplit("/", 1)[1]) for r in bad.collect()) == [
        ('"4"', "b.csv"), ('"6","y","z"', "b.csv"), ('five,"word"', "a.csv")]
