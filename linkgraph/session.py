"""Session helpers: shared work folders and Hadoop filesystem checks."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only where none is set.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local temporary folder is used only when Spark runs in local mode.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="linkgraph-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A per-application folder on the checkpoint filesystem for tables a job writes.

    The optional ``linkgraph.work.root`` setting overrides it.
    """
    root = spark.conf.get("linkgraph.work.root", None)
    if root:
        return root
    base = checkpoint_dir(spark)
    root = posixpath.join(base, "linkgraph-work")
    spark.conf.set("linkgraph.work.root", root)
    return root


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing folder name under :func:`work_root`."""
    return posixpath.join(work_root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was written to the end (its commit marker exists)."""
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def file_states(spark: SparkSession, df: DataFrame) -> list[list] | None:
    """Name, size and time of change of every file that ``df`` reads; None if it reads no files."""
    found = []
    for name in sorted(df.inputFiles()):
        fs, p = _fs_path(spark, name)
        status = fs.getFileStatus(p)
        found.append([name, status.getLen(), status.getModificationTime()])
    return found or None


def mark(spark: SparkSession, path: str, name: str) -> None:
    """Put an empty file into a table's folder; readers skip names that start with an underscore."""
    fs, p = _fs_path(spark, posixpath.join(path, name))
    fs.create(p, True).close()


def marks(spark: SparkSession, path: str, prefix: str) -> set[str]:
    """The names with ``prefix`` in a table's folder; none if there is no such folder."""
    fs, p = _fs_path(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(p) if f.getPath().getName().startswith(prefix)} if fs.exists(p) else set()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan gives fewer partitions than cores.

    Large inputs arrive in many file splits and pass through unchanged; a small
    input stored as one row group would otherwise be processed by a single task.
    Apply it to a plain scan: asking a plan with shuffles for its partition count
    would run those shuffles.
    """
    sc = df.sparkSession.sparkContext
    target = min_partitions or sc.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def growing(df: DataFrame) -> DataFrame:
    """Mark a join's side that grows with the graph, so that its rows are shuffled.

    Spark judges a saved table by its compressed files and would collect one many times
    that size at the driver to broadcast it.
    """
    return df.hint("merge")


#: Partitions for each core in the tables that a repeated step leaves behind.
STEP_PARTITIONS_PER_CORE = 4


def step_partitions(spark: SparkSession) -> int:
    """Partitions of a table that repeated steps read or leave behind."""
    return STEP_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism


def checkpoint(df: DataFrame, merge: bool = False) -> DataFrame:
    """Eager reliable checkpoint that evaluates the plan once.

    A checkpoint of an uncached plan runs it twice (once to count, once to write the
    files); caching it while the files are written avoids that. With ``merge``, partitions are put
    together until there are only a few for each core: steps that repeat often otherwise spend
    their time on starting tasks. How rows were dealt by a key is then no longer known.
    """
    checkpoint_dir(df.sparkSession)
    if merge:
        df = df.coalesce(step_partitions(df.sparkSession))
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
