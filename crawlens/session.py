"""Session helpers: building a session for local runs and finding the shared work folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; stored
results, checkpoints and streaming state all live under it.  Only a local-mode session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# SQL settings the jobs are planned for; a cluster session should carry them as well.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Build the runtime Bloom filter of the page-to-record joins even when the page side
    # is large.  The filter only drops records that cannot match (the join stays exact),
    # and it keeps the payloads of all other records out of the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4GB",
    # Eight bits for each of the 40 million pages that 4 GB hold, so the filter still filters.
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "40000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "40000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "320000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "320000000",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set ``JOB_SETTINGS`` on an existing session (for example a cluster session)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "crawlens") -> SparkSession:
    """A local session with the settings the jobs are tuned for (``JOB_SETTINGS``, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return (
        builder.config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored results and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a local-mode
    session gets a new temporary folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlens-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def results_root(spark: SparkSession, tables_dir: str) -> str:
    """Where a study over ``tables_dir`` stores its per-crawl results.

    One folder per input location, so studies over different inputs never share a table.
    """
    location = tables_dir.rstrip("/") if ":/" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(location.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return f"{work_root(spark)}/crawlens/{name}-{tag}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run (scratch tables, stream state)."""
    return f"{work_root(spark)}/crawlens/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a fresh folder and read them back.

    Unlike a checkpoint, a table on disk has a known size, so Spark can tell whether it
    is small enough to broadcast before it shuffles the other side of a join."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
