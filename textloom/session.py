"""Session helpers: the shared work folder and size-checked lookups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and job tables.

    The folder is the one named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without
    one, as in tests, gets a fresh private folder; on a cluster a folder on
    one machine would be invisible to the executors, so a missing setting
    is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    local = tempfile.mkdtemp(prefix="textloom-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


class LookupTooLarge(ValueError):
    """Raised when a lookup table exceeds the bound it is allowed to have."""


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small lookup table, refusing it if it has more than ``max_rows``.

    Lookup tables (lexicon, gazetteer, pronoun forms, abbreviations) are
    fixed-size reference data. They are turned into literal maps so that the
    per-document expressions need no join; the bound keeps that safe.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} has more than {max_rows} rows")
    return rows
