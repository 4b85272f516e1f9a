"""Word and bigram statistics over zipped text members and over the documents table.

The archives are unpacked once per run and staged as Parquet in the run's shared folder, so the
several branches of a report (interior tokens, edge tokens, seams) read columnar text instead of
unzipping again, and the lineage is cut at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators import tokens as tok
from martlet.operators.approx import heavy_hitters
from martlet.operators.ordering import running_aggregates
from martlet.plans.common import load
from martlet.sources.archives import quarantined_members, text_members, unpack_archives
from martlet.sources.csv import read_counts, write_csv, write_total
from martlet.sources.workspace import ensure_checkpoint_dir, new_run_dir

WORD_COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
# Characters of text whose pairs of words one task counts at once.
TEXT_PER_TASK = 32_000_000

BIGRAM_COUNTS_SCHEMA = T.StructType([T.StructField("bigram", T.StringType()), T.StructField("count", T.LongType())])


# ---------------------------------------------------------------------------------------------
# Building blocks over already unpacked members (path, member_index, member, text)


def normalized_documents(members: DataFrame) -> DataFrame:
    return tok.with_tokens(members).select("path", "member_index", "normalized")


def document_tokens(members: DataFrame) -> DataFrame:
    return tok.token_rows(tok.with_tokens(members), ["path", "member_index"])


def word_counts(members: DataFrame, boundary: str = "concat", keep_empty: bool = True) -> DataFrame:
    """Word frequencies; ``boundary='concat'`` joins the members into one text (tokens fuse at
    member boundaries), ``'document'`` keeps them apart (optionally without empty tokens)."""
    tokenized = tok.with_tokens(members)
    if boundary == "document":
        return tok.document_word_counts(tokenized, keep_empty)
    if boundary != "concat":
        raise ValueError("boundary must be 'concat' or 'document'")
    seam_rows = tok.seams(tok.edge_layout(tokenized))
    return tok.concat_words(tokenized, seam_rows).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def bigram_counts(members: DataFrame, boundary: str = "concat", keep_empty: bool = True) -> DataFrame:
    tokenized = tok.with_tokens(members)
    if boundary == "document":
        return tok.document_bigram_counts(tokenized, keep_empty)
    if boundary != "concat":
        raise ValueError("boundary must be 'concat' or 'document'")
    layout = tok.edge_layout(tokenized)
    seam_rows = tok.seams(layout)
    return tok.concat_bigrams(tokenized, layout, seam_rows).groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))


def corpus_seams(members: DataFrame) -> DataFrame:
    """Tokens of the joined corpus made of pieces from more than one member, numbered in order."""
    seam_rows = tok.seams(tok.edge_layout(tok.with_tokens(members))).where(F.col("members") > 1)
    numbered = running_aggregates(seam_rows, ["seam"], {"ordinal": (F.lit(1).cast("long"), "sum")})
    return numbered.select((F.col("ordinal") - 1).alias("seam"), "token", "members")


def next_word_pairs(members: DataFrame) -> DataFrame:
    tokenized = tok.with_tokens(members)
    layout = tok.edge_layout(tokenized)
    return tok.concat_pairs_with_positions(tokenized, layout, tok.seams(layout))


def top_terms(counts: DataFrame, term: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms, ties by term (binary order), ranked from 1."""
    best = counts.orderBy(F.col("count").desc(), F.col(term).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(term).asc()))
    return best.select(rank.cast("int").alias("rank"), term, "count")


def corpus_totals(members: DataFrame) -> DataFrame:
    """One row per boundary mode: tokens, distinct tokens, empty tokens, pairs and documents.

    Document-level totals enter as scalar subqueries (one aggregate row each)."""
    tokenized = tok.with_tokens(members)
    docs = tokenized.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.size("tokens")).alias("tokens"))
    documents = docs.select(F.col("documents").cast("long")).scalar()
    doc_pairs = docs.select(F.coalesce(F.col("tokens") - F.col("documents"), F.lit(0)).cast("long")).scalar()

    def summary(counts: DataFrame, mode: str, pairs) -> DataFrame:
        total = F.coalesce(F.sum("count"), F.lit(0)).cast("long")
        return counts.agg(
            F.lit(mode).alias("mode"),
            total.alias("total_words"),
            F.count(F.lit(1)).alias("distinct_words"),
            F.coalesce(F.sum(F.when(F.col("word") == "", F.col("count"))), F.lit(0)).cast("long").alias("empty_words"),
        ).select("mode", "total_words", "distinct_words", "empty_words", pairs.alias("total_bigrams"),
                 documents.alias("documents"))

    concat = summary(word_counts(members, "concat"), "concat", F.greatest(F.col("total_words") - 1, F.lit(0)).cast("long"))
    document = summary(tok.document_word_counts(tokenized, True), "document", doc_pairs)
    return concat.unionByName(document)


def collocations(members: DataFrame) -> DataFrame:
    """Every pair of neighbouring words with its count, the count that chance would give, and how far
    it lies above that, in units of the count's square root."""
    ensure_checkpoint_dir(members.sparkSession)
    counts = tok.document_pair_counts(tok.with_tokens(members)).checkpoint()
    total = counts.agg(F.sum("count")).first()[0]
    begins = counts.groupBy("first_word").agg(F.sum("count").cast("double").alias("begins"))
    ends = counts.groupBy("second_word").agg(F.sum("count").cast("double").alias("ends"))
    return (
        counts.join(begins, "first_word").join(ends, "second_word")
        .withColumn("expected", F.col("begins") * F.col("ends") / F.lit(total))
        .select("first_word", "second_word", "count", "expected", ((F.col("count") - F.col("expected")) / F.sqrt("count")).alias("score"))
    )


def document_keywords(members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the highest count times log(documents / documents with the
    word); ties go to the smaller word."""
    words = tok.token_rows(tok.with_tokens(members), tok.ORDER).where("token <> ''").groupBy(
        *tok.ORDER, F.col("token").alias("word")
    ).agg(F.count(F.lit(1)).alias("count"))
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    score = F.round(F.col("count") * F.log(F.lit(members.count()) / F.col("documents")), 6)
    best = Window.partitionBy(*tok.ORDER).orderBy(F.desc("score"), "word")
    return (
        words.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(*tok.ORDER, "rank", "word", "count", "documents", "score")
    )


# ---------------------------------------------------------------------------------------------
# Archives -> staged members


def stage_members(spark: SparkSession, archives: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Unpack every archive once, write decoded members and the quarantine under ``run_dir``,
    and return both read back from there.

    Members are rebalanced by their key, so that tokenising does not follow the archives' uneven
    sizes: adaptive execution merges small partitions and splits those above its advisory size.
    """
    unpacked = unpack_archives(archives).hint("rebalance", "path", "member_index")
    unpacked.write.mode("overwrite").parquet(f"{run_dir}/unpacked")
    staged = spark.read.parquet(f"{run_dir}/unpacked")
    text = text_members(staged)
    quarantine = quarantined_members(staged)
    quarantine.write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    return text, spark.read.parquet(f"{run_dir}/quarantine")


def _members(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    (archives,) = load(spark, tables_dir, "text_archives")
    run_dir = new_run_dir(spark, job)
    members, _ = stage_members(spark, archives, run_dir)
    return members, run_dir


def _documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    (documents,) = load(spark, tables_dir, "documents")
    return documents.where(F.col("text").isNotNull()).select("doc_id", "text")


def spread_documents(documents: DataFrame, characters: int = TEXT_PER_TASK) -> DataFrame:
    """Documents dealt to tasks with about ``characters`` of text each: a task that counts pairs of words holds each different
    one in memory, and the files that documents come from may be of any size."""
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return documents.repartition(size // characters + 1, "doc_id")


# ---------------------------------------------------------------------------------------------
# Runnable jobs


def run_text_archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "text_archive_extract")
    return members


def run_normalized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "normalized_documents")
    return normalized_documents(members)


def run_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "document_tokens")
    return document_tokens(members)


def run_corpus_seams(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "corpus_seams")
    return corpus_seams(members)


def run_next_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "next_word_pairs")
    return next_word_pairs(members)


def run_word_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts of the joined corpus, written sorted (count desc, word) as a headed CSV folder
    with the one-row ``total_words`` beneath it; returns the counts read back."""
    members, run_dir = _members(spark, tables_dir, "word_report")
    out = output_dir or f"{run_dir}/word_report"
    counts = word_counts(members, "concat").orderBy(F.col("count").desc(), F.col("word").asc())
    write_csv(counts, out)
    written = read_counts(spark, out, WORD_COUNTS_SCHEMA)
    write_total(written.agg(F.sum("count").alias("total_words")), out, "total_words")
    return written


def run_bigram_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    members, run_dir = _members(spark, tables_dir, "bigram_report")
    out = output_dir or f"{run_dir}/bigram_report"
    counts = bigram_counts(members, "concat").orderBy(F.col("count").desc(), F.col("bigram").asc())
    write_csv(counts, out)
    written = read_counts(spark, out, BIGRAM_COUNTS_SCHEMA)
    write_total(written.agg(F.sum("count").alias("total")), out, "total_bigrams")
    return written


def run_word_report_by_document(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    members, _ = _members(spark, tables_dir, "word_report_by_document")
    return word_counts(members, "document", keep_empty)


def run_bigram_report_by_document(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    members, _ = _members(spark, tables_dir, "bigram_report_by_document")
    return bigram_counts(members, "document", keep_empty)


def run_document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.document_word_counts(tok.with_tokens(_documents_table(spark, tables_dir)), True)


def run_document_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.document_bigram_counts(tok.with_tokens(spread_documents(_documents_table(spark, tables_dir))), True)


def run_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    members, _ = _members(spark, tables_dir, "top_words")
    return top_terms(word_counts(members, "concat"), "word", k)


def run_top_bigrams(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    members, _ = _members(spark, tables_dir, "top_bigrams")
    return top_terms(bigram_counts(members, "concat"), "bigram", k)


def run_corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "corpus_totals")
    return corpus_totals(members)


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _members(spark, tables_dir, "collocations")
    return collocations(members)


def run_document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    members, _ = _members(spark, tables_dir, "document_keywords")
    return document_keywords(members, k)


def run_approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Approximate top-``k`` words (documents kept apart, empty tokens included) in one pass."""
    members, _ = _members(spark, tables_dir, "approx_top_words")
    words = tok.with_tokens(members).select(F.explode("tokens").alias("word"))
    return heavy_hitters(words, "word", k)
