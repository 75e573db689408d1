"""Raw archive files to stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.session import new_run_dir
from crawlens.sources.archives import ARCHIVE_RECORDS, line_counts_of_contents, records_of_contents


def archive_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of every archive file, a first look at an archive: file, lines."""
    return line_counts_of_contents(spark.read.parquet(f"{tables_dir}/archive_files.parquet"))


def archive_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split every archive file into records and store them; returns the stored rows.

    Whole records are stored under ``accepted=true``, damaged ones with their status
    under ``accepted=false``.  Archives are read once for both.
    """
    root = out_root or new_run_dir(spark, "archive-records")
    records = records_of_contents(spark.read.parquet(f"{tables_dir}/archive_files.parquet"))
    records.withColumn("accepted", F.col("status") == "ok").write.partitionBy("accepted").parquet(root)
    return spark.read.schema(ARCHIVE_RECORDS + ", accepted boolean").parquet(root).drop("accepted")
