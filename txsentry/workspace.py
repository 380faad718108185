"""Where jobs keep their outputs, checkpoints and model files.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor and a restarted driver can reach it.
A job never falls back to a machine-local folder: set that option.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, or the one set with ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for a job over one input; reruns reuse it."""
    return f"{shared_root(spark)}/txsentry/{job}/{input_tag(tables_dir)}"


def application_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder for a job over one input, shared by everything in this Spark application."""
    return f"{job_folder(spark, job, tables_dir)}/app-{spark.sparkContext.applicationId}"


# One lock per run folder in this driver process: stopping a query does not
# stop a foreachBatch call already running in Python, and a restarted query may
# replay that batch at once; the replay waits for the straggler instead of
# writing the same partitions at the same time.
_RUN_LOCKS: dict[str, threading.Lock] = {}
_RUN_LOCKS_GUARD = threading.Lock()


def run_lock(run_dir: str) -> threading.Lock:
    with _RUN_LOCKS_GUARD:
        return _RUN_LOCKS.setdefault(run_dir, threading.Lock())
