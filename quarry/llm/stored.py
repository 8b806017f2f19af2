"""Intermediate tables in the shared folder, so that later steps read them as they were and know their size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(rows: DataFrame, path: str) -> DataFrame:
    """`rows`, written to the new folder `path` and read from there.

    A lost executor can't change what was written. Spark knows the size of the files, so it broadcasts a small
    table, and it can split the hot keys of a large one when it joins them.
    """
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
