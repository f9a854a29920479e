"""Session-level helpers: the shared working folder and table writes.

Jobs that must survive executor loss write their intermediate and final
tables under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so a lost task re-reads a written table
instead of recomputing a long lineage.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

AT_ONCE = 4


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; it is never invented here, because a
    folder local to one machine would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends an application folder to the configured one.
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared disk.
        folder = tempfile.mkdtemp(prefix="tabclass-checkpoint-")
        spark.sparkContext.setCheckpointDir(folder)
        return os.path.dirname(spark.sparkContext.getCheckpointDir())
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def input_key(*paths: str) -> str:
    """A short stable name for a set of inputs and this library version, used
    to namespace outputs that later runs resume from: a new version starts
    afresh instead of reusing results an older one wrote."""
    from tabclass import __version__

    joined = "|".join([__version__] + [os.path.abspath(p) if "://" not in p else p for p in paths])
    return hashlib.sha1(joined.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """Stable folder of one job over one input: results written here persist
    across restarts of the application, so a rerun can resume."""
    return f"{shared_dir(spark)}/tabclass/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_dir(spark)}/tabclass/runs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written copy back cuts the lineage: later stages and retried
    tasks start from the files instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, tasks: Sequence[Callable], at_once: int = AT_ONCE) -> list:
    """What each of ``tasks`` returns. They start in their order, up to ``at_once`` at a
    time, so that one that keeps few cores busy leaves the others to the next. They must
    not need one another. When one fails, those that have begun still end, no other
    begins, and its error is raised."""
    with_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(with_settings(task)) for task in tasks]
        wait(running, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [task.result() for task in running]


def committed_parts(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of ``column`` for which ``table`` has a finished part."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n.partition("=")[2] for n in names if n.startswith(f"{column}="))


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a written folder its final name, in one step on shared file systems."""
    jvm = spark.sparkContext._jvm
    path, target_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise RuntimeError(f"could not finish {target}")


def commit_part(df: DataFrame, table: str, column: str, value: str) -> None:
    """Add ``df`` to ``table`` as the part ``column=value``. It is written under
    a name that readers skip and then renamed, so a stopped write leaves nothing
    that counts, whether or not the cluster writes success markers."""
    unfinished = f"{table}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(unfinished)
    rename_folder(df.sparkSession, unfinished, f"{table}/{column}={value}")


def stored_bytes(spark: SparkSession, path: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
