"""Term weighting over bag-of-words counts (id, term, tf).

Weights use log2((N + 1) / (df + 1)); the base cancels once vectors are scaled to
unit length. Vectors come out in long form (id, dim, w) so products with other
vectors are joins on `dim`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.linalg import l2_normalize


def term_vectors(counts: DataFrame, id_col: str = "id", term: str = "term", tf: str = "tf") -> DataFrame:
    """One sparse raw-count vector per document: (id, terms ascending, counts aligned)."""
    grouped = counts.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct(term, tf))).alias("_v"))
    return grouped.select(
        id_col, F.col(f"_v.{term}").alias("terms"), F.col(f"_v.{tf}").alias("counts")
    )


def document_frequency(counts: DataFrame, id_col: str = "id", term: str = "term") -> DataFrame:
    """(term, df): documents with a count for the term."""
    return counts.select(id_col, term).distinct().groupBy(term).agg(F.count("*").alias("df"))


def idf_column(n_docs: int | Column, df: Column) -> Column:
    """Smoothed base-2 inverse document frequency."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log2((n + 1) / (df + 1))


def tfidf(counts: DataFrame, n_docs: int, id_col: str = "id", term: str = "term", tf: str = "tf") -> DataFrame:
    """Unit tf-idf vectors (id, dim, w); documents whose weights are all 0 have no rows.

    One weight per term of the vocabulary is broadcast, so that the counts stay where they are.
    """
    dfreq = document_frequency(counts, id_col, term).select(term, idf_column(n_docs, F.col("df")).alias("_idf"))
    raw = counts.join(F.broadcast(dfreq), term).select(
        F.col(id_col).alias("id"), F.col(term).alias("dim"), (F.col(tf) * F.col("_idf")).alias("w")
    )
    return l2_normalize(raw)


LETTER_RUN = r"\p{L}+"


def letter_run_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, term, tf): maximal runs of Unicode letters in the lower-cased text."""
    runs = F.regexp_extract_all(F.lower(F.col(text)), F.lit(LETTER_RUN), 0)
    return (
        docs.where(F.col(text).isNotNull())
        .select(id_col, F.explode(runs).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count("*").alias("tf"))
    )


def log2_idf(n_docs: int, df: int) -> float:
    """The same weight in plain Python, for small local checks."""
    return math.log2((n_docs + 1) / (df + 1))
