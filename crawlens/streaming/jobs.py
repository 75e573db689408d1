"""Streaming jobs over arriving index files and text-record files.

Each job reads a folder (or file) of Parquet as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch idempotently: a batch writes to its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure replaces its own
output and a restarted query resumes from the last committed batch without counting
anything twice.

* Topic volume and daily captures are streaming aggregations in complete mode.  Their
  state is one row per crawl (or crawl and day), so every batch writes the whole, small
  result; late rows have no watermark to fall behind and count in their own day.
* Streaming relevance is stateless: each batch reduces its records to the earliest one
  per (file, URL) and writes those candidates; the result keeps, per (file, URL), the
  earliest candidate over all batches, so it does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlens import schemas
from crawlens.config import TEXT_TERMS
from crawlens.functions.text import crawl_id, is_truncated, is_valid_utf8, term_frequency
from crawlens.operators.selection import topic_condition
from crawlens.operators.volume import zero_filled


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_batch(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The output of the highest batch id of a complete-mode sink (the full state)."""
    all_batches = spark.read.schema(schema + ", batch long").parquet(sink)
    last = all_batches.agg(F.max("batch").alias("batch"))
    return all_batches.join(F.broadcast(last), "batch").drop("batch")


def parquet_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over ``source``: a folder that receives Parquet files, or one file
    (streamed as its folder filtered to that name)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def index_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, source, schemas.URL_INDEX, max_files)


def start_topic_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    by_day: bool = False,
    tld: str = "uk",
    term: str = "covid",
    section: str = "/news/",
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a query counting topic captures per crawl (and UTC day) from index files
    arriving at ``source``; it processes what is there and stops (``availableNow``)."""
    rows = index_stream(spark, source, max_files).where((F.col("subset") == "warc") & topic_condition(tld, term, section))
    keys = [crawl_id(F.col("crawl")).alias("crawl")]
    if by_day:
        # Calendar day of the UTC instant, whatever the session time zone.
        keys.append(F.date_from_unix_date(F.floor(F.unix_micros("fetch_time") / F.lit(86_400_000_000)).cast("int")).alias("day"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )


def topic_volume_result(spark: SparkSession, sink: str, crawl_ids: DataFrame) -> DataFrame:
    """The streamed counts, one row per study crawl, 0 where none arrived."""
    counts = _latest_batch(spark, sink, "crawl string, n long")
    return zero_filled(crawl_ids, counts, ["n"])


def daily_captures_result(spark: SparkSession, sink: str, crawl_ids: DataFrame) -> DataFrame:
    """The streamed counts per day of the study's crawls."""
    counts = _latest_batch(spark, sink, "crawl string, day date, n long").join(crawl_ids, "crawl", "left_semi")
    return counts.select("crawl", "day", F.col("n").cast("bigint"))


def run_topic_counts(spark: SparkSession, source: str, checkpoint: str, sink: str, **kwargs) -> None:
    run_to_end(start_topic_counts(spark, source, checkpoint, sink, **kwargs))


# ---------------------------------------------------------------- relevance

def _frequency_candidates(terms: tuple[str, ...]):
    def reduce(batch: DataFrame) -> DataFrame:
        recs = batch.where((F.col("warc_type") == "conversion") & F.col("target_uri").isNotNull())
        usable = ~is_truncated(F.col("payload"), F.col("content_length")) & is_valid_utf8(F.col("payload"))
        scored = recs.select(
            "file",
            "target_uri",
            "record_no",
            usable.alias("usable"),
            F.when(usable, term_frequency(F.col("payload").cast("string"), terms)).alias("word_frequency"),
        )
        return scored.groupBy("file", "target_uri").agg(
            F.min_by(F.struct("record_no", "usable", "word_frequency"), F.col("record_no")).alias("c")
        ).select("file", "target_uri", "c.record_no", "c.usable", "c.word_frequency")
    return reduce


def start_page_frequency(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    terms: Iterable[str] = TEXT_TERMS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a query scoring text records from archive-record files arriving at ``source``."""
    reduce = _frequency_candidates(tuple(terms))
    stream = parquet_stream(spark, source, schemas.WET_RECORDS, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def page_frequency_result(spark: SparkSession, sink: str) -> DataFrame:
    """Per (file, URL), the earliest record over all batches, if it is usable."""
    cands = spark.read.schema("file string, target_uri string, record_no long, usable boolean, word_frequency double, batch long").parquet(sink)
    first = cands.groupBy("file", "target_uri").agg(
        F.min_by(F.struct("usable", "word_frequency"), F.col("record_no")).alias("c")
    )
    return first.where(F.col("c.usable")).select("file", "target_uri", F.col("c.word_frequency").alias("word_frequency"))
