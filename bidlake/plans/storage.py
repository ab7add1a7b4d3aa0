"""Where jobs write: folders under the cluster's shared checkpoint folder.

The folder comes from the session setting `spark.checkpoint.dir` (or the
context's checkpoint folder). On a cluster, jobs never fall back to a
machine-local folder: without a shared folder they stop with an error. A
single-machine `local[...]` session without the setting gets a fresh
scratch folder, set once on the session.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task sorts, groups or writes.
ROWS_PER_TASK = 250_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = os.path.join(tempfile.mkdtemp(prefix="bidlake-"), "checkpoint")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name` under the shared folder."""
    return os.path.join(shared_root(spark), "bidlake", f"{name}-{uuid.uuid4().hex[:12]}")


def write_folders(rows: DataFrame, path: str, by: list[str], raw: DataFrame) -> None:
    """Write rows into a folder per value of the columns `by`, replacing the folders that they touch.

    The rows of a folder are gathered first, so that not every task writes a
    file into every folder. Each task sorts its rows by folder. Spark sizes
    tasks by compressed bytes, which are few for offers, so large tables are
    dealt out by number of rows, and large source files in several parts.
    `raw` holds the rows before filtering; the last column of `by` names their source file.
    """
    total, largest = raw.groupBy(by[-1]).count().agg(F.sum("count"), F.max("count")).first()
    tasks = math.ceil((total or 0) / ROWS_PER_TASK)
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        parts = math.ceil(largest / ROWS_PER_TASK)
        rows = rows.repartition(tasks, *by, *([F.pmod(F.xxhash64(*rows.columns), F.lit(parts))] if parts > 1 else []))
    else:
        rows = rows.hint("rebalance", *by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
