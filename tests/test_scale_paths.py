"""The paths taken at scale: shuffle joins past the broadcast bound, split hot keys."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from fxledger.plans import storage
from tests.compare import diff


def test_hot_date_is_split_over_several_files(spark, scratch):
    hot = dt.date(2024, 11, 29)
    # A third of the rows on one date, the rest spread over a month.
    rows = spark.range(60000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(hot))
        .otherwise(F.date_add(F.lit(dt.date(2024, 11, 1)), (F.col("id") % 28).cast("int")))
        .alias("Date"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        storage.write_partitions(rows, scratch, ["Date"])
    finally:
        spark.conf.set(key, before)
    local = scratch.removeprefix("file:")
    hot_files = glob.glob(os.path.join(local, f"Date={hot}", "*.parquet"))
    assert len(hot_files) > 1
    assert spark.read.parquet(scratch).count() == 60000
