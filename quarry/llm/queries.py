"""Queries over a folder of tables: each applies one operator to a whole table and sums up what it found."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import alignment, decontaminate, html, jaccard, mixing, passages, pii, quality, secrets, simhash, topk, warc
from quarry.llm.spans import count_kind, in_order, listed
from quarry.session import run_folder
from quarry.tables import table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 5 highest inner products for every 50th vector, in steps of 1/256."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return topk.top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, score, start_word, stop_word): documents that hold a test item, exact or edited."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _digest(spans: Column) -> Column:
    return F.sha2(listed(spans).cast("binary"), 256)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plain ones, and a list that adds those in decoded layers."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in secrets.KINDS),
        _digest(in_order(F.col("base"), secrets.KINDS, by_kind_first=False)).alias("base_sha256"),
        listed(in_order(F.concat("base", "added"), secrets.KINDS, by_kind_first=False)).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    pages = html.extract_main_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, with the fingerprint in hexadecimal digits."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): how many words a mix of all sources takes of each document."""
    return mixing.mix_sources(table(spark, folder, "documents")).documents.drop("row")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    cut = passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    left = F.octet_length("kept").cast("long")
    return cut.select(
        "doc_id", (left + gone).alias("n_bytes"), gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all pages, written to WARC files and read back."""
    target = run_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), target)
    records = warc.read_archives(spark, target).select(
        warc.page_of(F.col("id")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), warc.page_of(F.col("refers_to")).alias("refers_to"),
    ).checkpoint()
    replies, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    sizes = replies.groupBy("payload_digest").agg(F.first("payload_bytes").alias("payload_bytes"))
    return replies.union(revisits.drop("payload_bytes").join(sizes, "payload_digest").select(*replies.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of pattern matches, and a list that adds what the tagger found."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in pii.KINDS),
        _digest(in_order(F.col("base"), pii.KINDS, by_kind_first=True)).alias("base_sha256"),
        listed(in_order(F.concat("base", "added"), pii.KINDS, by_kind_first=True)).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, table(spark, folder, "labels"))
    good = (F.col("score") >= quality.GOOD).cast("int")
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece-based tokenizer align in every document, and how usual their links are.

    `tokenizers` is the folder of `byte_bpe_50k.json` and `piece_bpe_32k.model`; by default the one that TOKENIZER_DIR names.
    """
    models = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = table(spark, folder, "documents")
    return alignment.link_counts(documents, f"{models}/byte_bpe_50k.json", f"{models}/piece_bpe_32k.model")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents that share 90 % of their runs of three words."""
    return jaccard.near_copies(table(spark, folder, "documents"))
