"""Where jobs write their outputs.

Jobs that must persist a result (a written table, a saved model, a streaming
checkpoint) write below a *shared* folder that every executor can reach.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read from
the session and never set here.  Only a local-mode session without that setting
falls back to a fresh temporary folder, because local executors share the
driver's disk.

Each run writes into a new folder of its own (``run-<time>-<random>``), so a rerun
never has to delete or overwrite anything.  A job that is given an output folder lists
the run there once it is complete, which makes it the current output in place of the
one before (``current_output``).  ``outdated_runs`` names the runs that nobody needs any more.  Nothing in this package removes a folder it did not make.
"""

from __future__ import annotations

import functools
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The folder, shared by all executors, below which jobs write their outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; outputs need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tablecraft-")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, not yet existing folder for one run of ``job``.

    ``root`` overrides the shared root (for example a team's output bucket).
    """
    return _new_run(f"{(root or shared_root(spark)).rstrip('/')}/tablecraft/{job}")


def _new_run(folder: str) -> str:
    return f"{folder.rstrip('/')}/run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def replaces_output(job):
    """Let a job that writes to a new folder ``out`` be run again and again with one ``out_dir``.

    The wrapped job takes ``(spark, tables, out_dir=None, **options)``.  It writes to a new
    folder below ``out_dir`` and becomes its current output when it is complete, so a run that
    stops halfway leaves the earlier output in force.  Without ``out_dir`` it writes below the
    shared folder.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, tables: str, out_dir: str | None = None, **options):
        if out_dir is None:
            return job(spark, tables, fresh_dir(spark, job.__name__), **options)
        out = _new_run(out_dir)
        result = job(spark, tables, out, **options)
        done = spark.createDataFrame([(out.rsplit("/", 1)[1], time.time_ns())], "run string, finished bigint")
        done.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/completed")
        return result
    return run


def completed_runs(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The list of complete outputs in ``out_dir``, or None before the first.

    For jobs it holds ``run`` (folder name) and ``finished`` (nanoseconds since 1970).
    """
    try:
        return spark.read.parquet(f"{out_dir.rstrip('/')}/completed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_output(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the last complete run into ``out_dir``, or None before the first."""
    runs = completed_runs(spark, out_dir)
    return runs and f"{out_dir.rstrip('/')}/{runs.agg(F.max_by('run', 'finished')).first()[0]}"


def outdated_runs(spark: SparkSession, out_dir: str, keep: int = 3, hours: float = 24) -> list[str]:
    """Folders of runs that can be removed, oldest first.

    A run can go once ``keep`` later runs are complete and it was replaced at least ``hours`` ago, which gives those who began
    to read it as the current output that long to end.  Removing the folders is left to the caller.
    """
    if keep < 1:
        raise ValueError("the current output must be kept")
    runs = completed_runs(spark, out_dir)
    done = sorted((r["finished"], r["run"]) for r in runs.collect()) if runs else []
    limit = time.time_ns() - int(hours * 3600e9)
    return [f"{out_dir.rstrip('/')}/{run}" for (_, run), (replaced, _) in zip(done[:-keep], done[1:]) if replaced <= limit]


def checkpointed(df):
    """``df`` materialised in the reliable checkpoint folder, with its lineage cut.

    Uses the SparkContext's checkpoint folder (``spark.checkpoint.dir``); only when
    none is set does it point the context at a folder below ``shared_root``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
