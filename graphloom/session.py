"""Session helpers: where iterative jobs cut lineage and where jobs write tables.

Iterative graph jobs checkpoint their state every round so that the plan stays
small and a lost executor only costs the current round.  Checkpoints go to the
shared folder named by ``spark.checkpoint.dir``; the library never invents a
machine-local folder on a cluster.  Only a ``local[...]`` session without that
setting (a laptop or a test) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import contextlib
import contextvars
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative graph jobs need a shared "
                "checkpoint folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="graphloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# The scratch folders of the algorithm runs in progress, the innermost last.
_SCRATCH: contextvars.ContextVar[tuple[str, ...]] = contextvars.ContextVar("graphloom_scratch", default=())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the checkpoint folder and read it back.

    The returned DataFrame has none of ``df``'s lineage, so loops do not grow
    their plans, a lost executor only costs the current round, and the size
    estimate Spark plans with is the real size of the written files (a
    checkpointed plan would carry its parent's estimate forward, and join
    estimates compound over the rounds of a loop).  Inside :func:`scratch`
    the table goes to the run's scratch folder and is removed with it.
    """
    spark = df.sparkSession
    runs = _SCRATCH.get()
    base = runs[-1] if runs else f"{checkpoint_dir(spark).rstrip('/')}/rounds"
    path = f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a run's result outside its scratch folder (it outlives the run).

    The result of a run inside another one goes to the outer run's scratch
    folder, so only the outermost result is left when all have ended.
    """
    spark = df.sparkSession
    outer = _SCRATCH.get()[:-1]
    base = outer[-1] if outer else f"{checkpoint_dir(spark).rstrip('/')}/results"
    path = f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def scratch(spark: SparkSession):
    """A fresh folder for one algorithm run's per-round tables.

    Every :func:`cut_lineage` inside the block writes below it; when the block
    ends (normally or not) the folder, which this run created, is removed, so
    iterative jobs leave only their :func:`keep` results behind.  Results the
    block returns must therefore be kept, not read lazily from its rounds.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"
    token = _SCRATCH.set((*_SCRATCH.get(), folder))
    try:
        yield folder
    finally:
        _SCRATCH.reset(token)
        _remove_own_folder(spark, folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` (created by this run) through the Hadoop file system API."""
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception:
        # Without a JVM gateway (e.g. a remote client) the folder stays, as checkpoints do.
        pass


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs write their result tables (default: checkpoint dir)."""
    if out_dir:
        return out_dir.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tables"


def fresh_table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new, never used location for one run's output table ``name``.

    Every run writes to its own folder, so a rerun after a failure or after
    success never overwrites or deletes an earlier table.
    """
    return f"{output_root(spark, out_dir)}/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new ``path`` (error if it exists) and read it back."""
    spark = df.sparkSession
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def same_location(a: str, b: str) -> bool:
    """True when two paths name the same folder (used to refuse in-place writes)."""
    def norm(p: str) -> str:
        p = p.rstrip("/")
        if p.startswith("file:"):
            p = p[len("file:"):]
            while p.startswith("//"):
                p = p[1:]
        return os.path.normpath(p) if "://" not in p else p
    return norm(a) == norm(b)
