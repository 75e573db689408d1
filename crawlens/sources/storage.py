"""Stored stage results: Parquet tables partitioned by crawl, in one folder for each run.

A run writes the crawls it processed to a folder of its own, ``run=<id>/crawl=<crawl>``,
and then appends one row per crawl (crawl, rows, run id) to the table's log, with the
parameters the rows were made with.  The log names the run that holds each crawl's
current rows, so a rerun replaces exactly the crawls it processed, empty ones included,
a stopped run leaves nothing behind that would be read, and results read earlier stay
readable whatever runs later.  A restarted job skips the crawls that the log names with
its own parameters.  Folders of replaced runs stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("parameters", T.StringType()),
])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class CrawlTable:
    """A result table at ``<root>/<name>`` partitioned by ``crawl``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        if "crawl" not in schema.fieldNames():
            raise ValueError("a crawl table needs a crawl column")
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.log_path = f"{root.rstrip('/')}/_commits/{name.replace('/', '__')}"
        self.schema = schema

    # ------------------------------------------------------------------ reading
    def read(self, crawls: Iterable[str] | None = None) -> DataFrame:
        """The current rows of the given crawls, or of all."""
        columns = ["crawl", *[c for c in self.schema.fieldNames() if c != "crawl"]]
        paths = [f"{self.path}/run={r.run_id}/crawl={r.crawl}" for r in self._current(crawls).where("rows > 0").collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(columns)
        stored = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*sorted(paths))
        return stored.select(columns)

    def commits(self) -> DataFrame:
        if exists(self.spark, self.log_path):
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _current(self, crawls: Iterable[str] | None = None) -> DataFrame:
        """Each crawl's last commit."""
        log = self.commits() if crawls is None else self.commits().where(F.col("crawl").isin(list(crawls)))
        last = log.groupBy("crawl").agg(F.max_by(F.struct("rows", "run_id", "parameters"), F.struct("committed_at", "run_id")).alias("last"))
        return last.select("crawl", "last.*")

    def complete_crawls(self, crawls: Iterable[str], parameters: str = "") -> set[str]:
        """Crawls whose current rows were made with ``parameters``."""
        same = F.coalesce("parameters", F.lit("")) == parameters
        return {r.crawl for r in self._current(crawls).where(same).collect()}

    # ------------------------------------------------------------------ writing
    def replace(self, df: DataFrame, crawls: Iterable[str], parameters: str = "") -> dict[str, int]:
        """Make the rows of ``df`` the current ones of ``crawls``; rows of other crawls are
        left out.  Returns the rows written per crawl.  ``parameters`` is logged."""
        crawls = list(dict.fromkeys(crawls))
        run_id = uuid.uuid4().hex
        path = f"{self.path}/run={run_id}"
        df.select(*self.schema.fieldNames()).where(F.col("crawl").isin(crawls)).write.partitionBy("crawl").parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path).groupBy("crawl").agg(F.count(F.lit(1)).alias("n"))
        counts = dict.fromkeys(crawls, 0) | {r.crawl: r.n for r in written.collect()}
        self._log(counts, run_id, parameters)
        return counts

    def _log(self, counts: dict[str, int], run_id: str, parameters: str) -> None:
        rows = [(c, int(n), run_id) for c, n in counts.items()]
        log = self.spark.createDataFrame(rows, "crawl string, rows bigint, run_id string").withColumns(
            {"committed_at": F.current_timestamp(), "parameters": F.lit(parameters)}
        )
        log.coalesce(1).write.mode("append").parquet(self.log_path)


def new_run(path: str) -> str:
    """A folder of its own for one run's rows, so that earlier runs' rows stay readable."""
    return f"{path}/run={uuid.uuid4().hex}"


def export_rows(df: DataFrame, path: str, fmt: str) -> None:
    """Write rows for an outside consumer, one folder per crawl: JSON lines, or CSV
    without a header row."""
    writer = df.write.partitionBy("crawl")
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", "false").csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
