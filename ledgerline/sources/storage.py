"""Where jobs keep their outputs and lineage cuts.

Jobs write their tables, exports and streaming checkpoints under the shared
folder the cluster names in ``spark.checkpoint.dir``. Every run takes a fresh
sub-folder, so reruns never collide. Only tables that a run wrote itself are ever
removed, and only by :func:`keep_result_only`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

CONF_KEY = "spark.checkpoint.dir"

#: Folders that the running step has written, while :func:`keep_result_only` watches one.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints.

    It is read from ``spark.checkpoint.dir``, or else from the folder set with
    ``SparkContext.setCheckpointDir``. A local session without either gets one
    temporary folder, since its executors share the driver's disk; a cluster
    session is refused, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CONF_KEY, None) or spark.conf.get(CONF_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CONF_KEY} to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="ledgerline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, not yet created, unique to one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written table.

    The plan runs once; adaptive execution sizes the written files, and the
    read-back is split by file size, so tiny intermediates do not carry
    hundreds of near-empty partitions into later steps. A table in the shared
    folder survives the loss of executors. The folder belongs to this run.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ledgerline/stage-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keep_result_only(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``step`` returns as a table, then remove the tables that :func:`cut_lineage` wrote for it.

    DataFrames that ``step`` made and kept elsewhere can't be read afterwards. If
    it fails, its tables stay.
    """
    written: list[str] = []
    watching = _written.set(written)
    try:
        result = step()
    finally:
        _written.reset(watching)
    result = cut_lineage(result)
    for folder in written:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def cut_lineage_keep_layout(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably, keeping its partitions and their row order.

    Reliable checkpoints survive the loss of executors, unlike local ones. The
    rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the count and again for the checkpoint files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
