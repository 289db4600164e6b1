"""Tests for partitioning files across decoding tasks."""

from pyspark.sql import functions as F

from stockcast.sources.files import repartition_files


def test_repartition_files_limits_bytes_per_partition(spark):
    listing_df = spark.range(2000, numPartitions=1).withColumn("size", F.lit(50_000))
    files_df, file_count = repartition_files(listing_df)
    partition_sizes = (
        files_df.groupBy(F.spark_partition_id()).agg(F.sum("size")).collect()
    )
    assert file_count == 2000 and max(row[1] for row in partition_sizes) < 5 << 20
