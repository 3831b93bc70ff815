"""Session helpers: the shared work folder, small-side join choice and the number of tasks for large inputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Input files for one task that compares whole rows. Telemetry takes about forty times as much there as in a compressed file.
TASK_FILE_BYTES = 8 << 20


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir``, the reliable storage every executor
    can reach; machine-local temporary folders would not survive the loss of
    an executor. Raises when the session names no such folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{shared_work_root(spark)}/voltarc/{label}-{uuid.uuid4().hex[:12]}"


def has_shared_folder(spark: SparkSession) -> bool:
    """True when the session names a shared folder (conf or SparkContext checkpoint directory)."""
    sc = spark.sparkContext
    return bool(sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared work root if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_work_root(spark)}/voltarc/checkpoints")


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` when a count proves it small, else leave the join to the planner.

    The count runs on the (usually tiny, pre-aggregated) side only. Beyond the
    bound the planner's shuffle join is used, with AQE able to split skew.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def input_bytes(rows: DataFrame) -> int:
    """Size of the files that ``rows`` are read from; they are listed, not opened. Rows from elsewhere count as 0."""
    files = [unquote(f) for f in rows.inputFiles()]
    try:
        return files and rows.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0
    except AnalysisException:  # a name that Spark takes for a pattern
        return 0


def tasks_for(rows: DataFrame) -> int:
    """Over how many tasks to deal ``rows``: the session's shuffle partitions, or more if the input files are large.

    So the memory that one task needs does not grow with the input.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(rows) // TASK_FILE_BYTES))


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made. Never pass a path that came from a caller or from data."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def read_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors while several outputs are made from them, so that their source is read once.

    What does not fit in memory goes to the executors' disks; parts lost with an executor are read again.
    """
    kept = rows.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent jobs at the same time, so that small ones don't leave the cluster idle; returns their results.

    All steps end before an error of one of them is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        started = [pool.submit(step) for step in steps]
    return [x.result() for x in started]
