"""Jobs that treat every landed file as a data set of its own, all files in the same series of Spark jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import factorization as mf
from quarry.operators.linalg import l2_normalize
from quarry.operators.linkage import centroid_merges, clusters_after
from quarry.operators.pairs import packed_vectors
from quarry.operators.text import idf_column
from quarry.plans.landing import docword_header_check, ingest_docword_lines, ingest_rating_lines
from quarry.session import run_folder, shared_dir
from quarry.sources.text import write_clusters, write_metrics

#: Rows of a matrix whose gaps are filled in one task.
ROWS = 1000


def _in_file(name: str) -> Column:
    """A row, column, document or word together with its file, as a key."""
    return F.struct("file_name", F.col(name).alias("id"))


def complete_rating_files(spark: SparkSession, folder: str, out: str | None = None, rank: int = 2, iterations: int = 10) -> DataFrame:
    """(file_name, row, col, predicted) for every gap of every landed rating file.

    A gap is a row and a column that each have ratings in the file, but none in common. Each file is factored as a
    matrix of its own: rows and columns carry their file's name, so no factor sees another file. The
    error after each iteration goes to `out` (by default a new run folder), one folder of text lines per file.
    """
    shared_dir(spark)
    cells = ingest_rating_lines(spark, folder)
    cells = cells.select(_in_file("row").alias("r"), _in_file("col").alias("c"), F.col("stars").cast("double").alias("v")).checkpoint()
    rows, cols = (mf.ones_factors(cells.select(F.col(x).alias("id")).distinct(), rank) for x in "rc")
    state = run_folder(spark, "rating-files")
    for i in range(1, iterations + 1):
        rows = mf.uv_update(cells, rows, cols, "r", "c", rank).checkpoint()
        cols = mf.uv_update(cells, cols, rows, "c", "r", rank).checkpoint()
        misses = mf.predict(cells, rows, cols, rank).withColumn("miss", F.pow(F.col("v") - F.col("pred"), 2))
        errors = misses.groupBy("r.file_name").agg(F.sqrt(F.avg("miss")).alias("rmse"))
        errors.withColumn("iteration", F.lit(i)).write.parquet(f"{state}/{i}")
    errors = spark.read.parquet(*(f"{state}/{i}" for i in range(1, iterations + 1)))
    write_metrics(errors, "iteration", "rmse", out or f"{state}/rmse", by="file_name")

    parts = rows.groupBy("id.file_name").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"))
    rows = rows.withColumn("file_name", F.col("id.file_name")).join(parts, "file_name")
    rows = rows.select("file_name", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.col("id").alias("r"), F.col("f").alias("p"))
    cols = cols.withColumn("file_name", F.col("id.file_name")).join(parts, "file_name")
    cols = cols.select("file_name", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("id").alias("c"), F.col("f").alias("q"))
    gaps = rows.join(cols, ["file_name", "part"]).join(cells, ["r", "c"], "left_anti")
    score = F.aggregate(F.zip_with("p", "q", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return gaps.select("file_name", F.col("r.id").alias("row"), F.col("c.id").alias("col"), F.round(score, 6).alias("predicted"))


def docword_file_clusters(spark: SparkSession, folder: str, out: str | None = None, k: int = 5) -> DataFrame:
    """(file_name, doc, cluster): the documents of every landed bag-of-words file, in `k` clusters named by their smallest document.

    Each file is a corpus of its own, clustered by centroid linkage over unit tf-idf vectors. A file takes part if its
    header declares at least as many documents and words as its lines use. `out` (by default a new run folder) gets
    `clusters`, with a folder of text lines per file, one line for each cluster, and the table `set_aside` of the other files.
    """
    shared_dir(spark)
    out = out or run_folder(spark, "docword-clusters")
    files = docword_header_check(spark, folder)
    fits = F.coalesce(
        (F.col("declared_docs") >= F.coalesce("max_doc", F.lit(0))) & (F.col("declared_vocab") >= F.coalesce("max_word", F.lit(0))), F.lit(False)
    )
    files = files.withColumn("fits", fits).checkpoint()
    files.where("not fits").drop("fits").write.parquet(f"{out}/set_aside")
    files = files.where("fits and declared_docs > 0").select("file_name", F.col("declared_docs").alias("n"))

    counts = ingest_docword_lines(spark, folder).join(files, "file_name").groupBy("file_name", "n", "doc", "word").agg(F.sum("cnt").alias("cnt"))
    uses = counts.groupBy("file_name", "word").agg(F.count("*").alias("df"))
    weight = F.col("cnt") * idf_column(F.col("n"), F.col("df"))
    vectors = l2_normalize(counts.join(uses, ["file_name", "word"]).select(_in_file("doc").alias("id"), F.col("word").alias("dim"), weight.alias("w")))
    docs = files.select("file_name", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("doc")).select(_in_file("doc").alias("id"))
    packed = packed_vectors(vectors, docs).select("id.file_name", "id.id", "dims", "ws").checkpoint()
    found = clusters_after(packed, centroid_merges(packed, "file_name"), "file_name", k).withColumnRenamed("id", "doc").checkpoint()
    write_clusters(found, f"{out}/clusters", "doc", by="file_name")
    return found
