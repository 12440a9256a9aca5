"""The source profile follows the tables as they are stored."""

from pyspark.sql import functions as F

from starlens import jobs
from tests.oracle import data_folder


def test_profile_shows_added_columns_and_stored_types(spark, tmp_path):
    for name in jobs.SOURCE_TABLES:
        stored = spark.read.parquet(f"{data_folder('odd')}/{name}.parquet")
        (stored.withColumn("id", F.col("id").cast("decimal(12,0)")).withColumn("added", F.lit(None).cast("smallint"))
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    types = {(r.table_name, r.column_name): r.data_type for r in jobs.table_inventory(spark, str(tmp_path)).collect()}
    nulls = {(r.table_name, r.column_name): r.null_rate for r in jobs.null_profile(spark, str(tmp_path)).collect()}
    for name in jobs.SOURCE_TABLES:
        assert types[name, "added"] == "smallint"
        assert types[name, "id"] == "decimal(12,0)"
        assert nulls[name, "added"] == 1.0
