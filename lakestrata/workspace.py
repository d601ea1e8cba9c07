"""Where a job keeps its tables, scratch data and stream checkpoints.

Everything lives under the folder that the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Each run takes a fresh sub-folder, so runs sharing one session never
see each other's tables, and a lazily returned result keeps reading valid files.
"""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (session setting or SparkContext).

    A local-mode session without one gets a new temporary folder, since its only executor is this
    machine; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakestrata-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/lakestrata/{name}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """A short identifier that keeps one run's catalog schemas apart from another's."""
    return uuid.uuid4().hex[:10]


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set runtime SQL options for a block and restore the caller's values afterwards."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def reserve_numbers(spark: SparkSession, state: str, n: int, initial: int = 0) -> int:
    """Reserve the ``n`` numbers after the last one reserved, and return that last one (``initial`` at first).

    Each reservation is a file in the folder ``state``, named after the number it follows, which holds its own last number.
    It is written aside and put in place, which fails if another run was faster; then the next numbers are tried. So runs
    at the same time never share a number, on local disks and on file systems that move files atomically.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(state)
    files = hadoop.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    while True:
        taken = [int(name[6:]) for st in fs.listStatus(folder) if (name := st.getPath().getName()).startswith("after-")]
        last = initial
        if taken:
            stream = fs.open(hadoop.Path(folder, f"after-{max(taken):020d}"))
            last = int(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
        aside, place = hadoop.Path(folder, f"_new-{uuid.uuid4().hex}"), hadoop.Path(folder, f"after-{last:020d}")
        out = fs.create(aside, False)
        out.write(str(last + n).encode())
        out.close()
        try:
            if fs.getUri().getScheme() == "file":  # Hadoop's move may replace a file there that has just appeared; a link never does
                os.link(aside.toUri().getPath(), place.toUri().getPath())
            else:
                files.rename(aside, place, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
            return last
        except FileExistsError:
            pass
        except Py4JJavaError as e:
            if e.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
        finally:
            fs.delete(aside, False)


def utc_job(job):
    """Run a job with the session time zone set to UTC, then restore the caller's zone.

    Date parts, day and hour buckets and epoch conversions of the job are then UTC whatever the
    caller's session says; Spark fixes the zone of each expression when it analyses the plan, so the
    lazily returned result keeps UTC after the caller's zone is restored.
    """
    import functools

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with session_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
            return job(spark, *args, **kwargs)

    return run


def count_data_files(spark: SparkSession, path: str) -> int:
    """Data files (``part-*``) directly in a folder; 0 when the folder does not exist."""
    if not path_exists(spark, path):
        return 0
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(hpath) if st.isFile() and st.getPath().getName().startswith("part-"))
