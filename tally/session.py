"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest number of rows a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that one task holds in memory where ``dealt`` or ``dealt_in_order`` is used.
ROWS_PER_TASK = 200_000


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and job outputs written by this library go there, so that
    every executor (and a restarted job) sees them. A cluster must set it; a
    local session without one gets a private folder, as in tests.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is reused and must not be recomputed differently
    (row numbering) or where an iterative plan would otherwise grow.

    An eager checkpoint runs one job to compute the rows and a second to
    write them; the rows are cached for the length of the call so that the
    second job writes them instead of computing them again. The returned
    DataFrame reads the checkpoint files, so the cache is dropped at once.
    """
    work_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it from there.

    Cuts the lineage, and tells the planner the size of the rows. Their order
    and partitions are not kept.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is within ``max_rows``.

    Beyond the bound the side is left to the planner, which shuffles it.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def dealt(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Deal the ``n_rows`` rows of ``df`` over tasks of about ``ROWS_PER_TASK``, by ``key`` if given.

    For steps that hold a task's rows in memory: a file that packs well has many rows in each
    split, so the splits do not bound them.
    """
    return df.repartition(_tasks_for(df, n_rows), *key)


def dealt_in_order(df: DataFrame, n_rows: int, *order: str) -> DataFrame:
    """As :func:`dealt`, but each task has one range of ``order``.

    For writing a partitioned table: a task then writes few of its folders, and a folder with
    many rows is written by several tasks.
    """
    return df.repartitionByRange(_tasks_for(df, n_rows), *order)


def _tasks_for(df: DataFrame, n_rows: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def read_if_written(spark: SparkSession, path: str,
                    schema: StructType | None = None) -> DataFrame | None:
    """The Parquet rows at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
