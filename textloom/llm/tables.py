"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textloom.session import new_run_dir


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    What follows starts from the files: the work before is done once, and a
    lost executor costs no recomputation of it. The folder stays until the
    owner of the shared folder clears it, as the result may be read later.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
