"""Markers for restartable iterative jobs, kept beside each step's saved output.

A step folder `<dir>/<name>=<n>` counts as finished once it holds a `_DONE` file;
the file's text records the step's scalar result (an RMSE or a shift). Files are
written through the Hadoop file system API, so any shared store Spark reads works.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def finished_steps(spark: SparkSession, folder: str, name: str, begun: bool = False) -> list[int]:
    """Numbers n of the finished `<name>=<n>` step folders, ascending; with `begun`, also of unfinished ones."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    done = []
    for st in fs.listStatus(jpath):
        base = st.getPath().getName()
        if base.startswith(f"{name}=") and (begun or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_DONE"))):
            done.append(int(base.split("=", 1)[1]))
    return sorted(done)


def mark_finished(spark: SparkSession, step_folder: str, text: str) -> None:
    jpath, fs = _fs(spark, f"{step_folder}/_DONE")
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, step_folder: str) -> str:
    jpath, fs = _fs(spark, f"{step_folder}/_DONE")
    stream = fs.open(jpath)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
    line = reader.readLine()
    reader.close()
    return line
