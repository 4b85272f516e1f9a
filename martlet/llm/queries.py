"""Runnable jobs over the training-data tables, each ``(spark, tables_dir)``, with digests of the operators' outputs.

Tokenizer files are read from ``tokenizer_dir``, or from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import extraction, lattice, licenses, minhash, packing, quality, repeats, tokens, toxicity, warc
from martlet.sources.workspace import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    packed = packing.pack_documents(spark, _table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list what each record holds."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4, threshold=0.8)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    encoded = tokens.encode_documents(spark, _table(spark, tables_dir, "documents"), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, and each vector's number of such neighbours."""
    return lattice.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without stretches of 200 bytes or more that occur elsewhere."""
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents"), least=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out for evaluation."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagger = toxicity.learn_tagger(toxicity.labelled_sample(docs, _table(spark, tables_dir, "labels").where(~held_out)))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_documents(docs, tagger).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "spans")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality.learn_rules(quality.labelled_sample(docs, _table(spark, tables_dir, "labels")))
    return quality.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.main_texts(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
