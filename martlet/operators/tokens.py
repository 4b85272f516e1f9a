"""Tokens of text documents and the two ways of counting them.

*Document mode* tokenises each document on its own: per-row array functions, no ordering needed.

*Concat mode* counts the corpus as if every document were joined into one text with nothing in
between, so the last token of one document fuses with the first token of the next, and a
document of a single token fuses whole into its neighbours. Instead of building that text, each
document's edge tokens are routed to *seams*:

1. a document is *split* when it has two or more tokens; ``g`` is the running count of split
   documents in corpus order, the current one included;
2. a split document gives its first token to seam ``g - 1`` and its last to seam ``g``; any other
   document gives its only token to seam ``g``;
3. a seam's token is its pieces concatenated in corpus order.

The corpus' token sequence is then seam 0, the interior tokens of split document 1, seam 1, ...,
seam G. Only small edge rows take part in the ordered running count (see
:mod:`martlet.operators.ordering`); interior tokens and pairs are counted where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import adjacent_pairs, normalize_text, pair_rows, pair_text, split_tokens
from martlet.operators.ordering import running_aggregates
from martlet.sources.workspace import ensure_checkpoint_dir

ORDER = ["path", "member_index"]


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``normalized`` and ``tokens`` (empty tokens kept) to documents."""
    normalized = normalize_text(F.col(text_col))
    return docs.withColumn("normalized", normalized).withColumn("tokens", split_tokens(F.col("normalized")))


def token_rows(tokenized: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token position: ``keys, pos, token``."""
    return tokenized.select(*keys, F.posexplode("tokens").alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def _kept(tokens, keep_empty: bool):
    return tokens if keep_empty else F.filter(tokens, lambda t: t != F.lit(""))


def document_word_counts(tokenized: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Word frequencies with documents kept apart (partial counts per task, then one shuffle)."""
    words = tokenized.select(F.explode(_kept(F.col("tokens"), keep_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_bigram_counts(tokenized: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Adjacent pair frequencies inside each document only."""
    exploded, bigram = pair_rows(adjacent_pairs(_kept(F.col("tokens"), keep_empty)))
    pairs = tokenized.select(exploded).select(bigram.alias("bigram"))
    return pairs.groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))


def document_pair_counts(tokenized: DataFrame) -> DataFrame:
    """Neighbouring words (empty tokens left out) inside each document: ``first_word, second_word, count``."""
    pairs = tokenized.select(F.explode(adjacent_pairs(_kept(F.col("tokens"), False))).alias("pair"))
    return pairs.groupBy(F.col("pair")["a"].alias("first_word"), F.col("pair")["b"].alias("second_word")).agg(
        F.count(F.lit(1)).alias("count")
    )


def edge_layout(tokenized: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per document, in corpus order: token count ``n``, edge tokens and the running values
    ``g`` (split documents so far, inclusive) and ``interior_before`` (interior tokens of
    earlier documents).

    The edge rows (one small row per document) are checkpointed before the running counts, so the
    text is tokenised once for them, and the finished layout, which feeds several branches
    (seams, edge pairs, positions), is checkpointed again; both go to the shared checkpoint folder.
    """
    n = F.size("tokens")
    edges = tokenized.select(
        *ORDER,
        n.alias("n"),
        F.element_at("tokens", 1).alias("first"),
        F.element_at("tokens", -1).alias("last"),
        F.when(n >= 3, F.element_at("tokens", 2)).alias("second"),
        F.when(n >= 3, F.element_at("tokens", -2)).alias("penult"),
        (n >= 2).cast("long").alias("is_split"),
        F.greatest(n - 2, F.lit(0)).cast("long").alias("interior"),
    )
    ensure_checkpoint_dir(tokenized.sparkSession)
    edges = edges.checkpoint(eager=True)
    running = running_aggregates(
        edges,
        ORDER,
        {"g": ("is_split", "sum"), "interior_upto": ("interior", "sum")},
        inclusive=True,
        partitions=partitions,
    )
    layout = running.withColumn("interior_before", F.col("interior_upto") - F.col("interior")).drop("interior_upto")
    return layout.checkpoint(eager=True)


def seams(layout: DataFrame) -> DataFrame:
    """``seam, token, members``: every seam of the joined corpus (seam 0 .. G).

    A seam gathers the pieces of the documents between two split documents; the non-empty
    pieces are exactly the characters of one output token, so the gathered list is bounded by
    that token's length however many (empty) members the seam spans.
    An empty corpus has the single empty seam 0.
    """
    split_first = layout.where(F.col("n") >= 2).select(
        (F.col("g") - 1).alias("seam"), *ORDER, F.col("first").alias("piece")
    )
    split_last = layout.where(F.col("n") >= 2).select(F.col("g").alias("seam"), *ORDER, F.col("last").alias("piece"))
    whole = layout.where(F.col("n") < 2).select(F.col("g").alias("seam"), *ORDER, F.col("first").alias("piece"))
    pieces = split_first.unionByName(split_last).unionByName(whole)
    # Only non-empty pieces are gathered (empty ones add no characters but are counted), so a
    # seam's gathered list is never longer than its own output token.
    gathered = pieces.groupBy("seam").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("piece") != "", F.struct(*ORDER, "piece")))
        ).alias("parts"),
        F.count(F.lit(1)).alias("pieces"),
    )
    found = gathered.select(
        F.col("seam").cast("long").alias("seam"),
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("token"),
        F.col("pieces").cast("int").alias("members"),
    )
    spark = layout.sparkSession
    empty_corpus = spark.range(1).where(~layout.exists()).select(
        F.lit(0).cast("long").alias("seam"), F.lit("").alias("token"), F.lit(0).alias("members")
    )
    return found.unionByName(empty_corpus)


def concat_words(tokenized: DataFrame, seam_rows: DataFrame) -> DataFrame:
    """Tokens of the joined corpus: interior tokens of split documents plus one per seam."""
    interior = tokenized.where(F.size("tokens") >= 3).select(
        F.explode(F.slice("tokens", 2, F.size("tokens") - 2)).alias("word")
    )
    return interior.unionByName(seam_rows.select(F.col("token").alias("word")))


def _edge_pairs(layout: DataFrame, seam_rows: DataFrame) -> DataFrame:
    """Pairs touching a seam, one to two per split document, with their corpus position."""
    left = seam_rows.select(F.col("seam").alias("left_seam"), F.col("token").alias("left_token"))
    right = seam_rows.select(F.col("seam").alias("right_seam"), F.col("token").alias("right_token"))
    split_docs = layout.where(F.col("n") >= 2).select(
        "n", "g", "second", "penult", ((F.col("g") - 1) + F.col("interior_before")).alias("p0")
    )
    joined = split_docs.join(left, F.col("g") - 1 == F.col("left_seam")).join(right, F.col("g") == F.col("right_seam"))
    two = joined.where(F.col("n") == 2).select(
        F.col("p0").alias("pos"), F.col("left_token").alias("word"), F.col("right_token").alias("next_word")
    )
    first = joined.where(F.col("n") >= 3).select(
        F.col("p0").alias("pos"), F.col("left_token").alias("word"), F.col("second").alias("next_word")
    )
    last = joined.where(F.col("n") >= 3).select(
        (F.col("p0") + F.col("n") - 2).alias("pos"), F.col("penult").alias("word"), F.col("right_token").alias("next_word")
    )
    return two.unionByName(first).unionByName(last)


def concat_bigrams(tokenized: DataFrame, layout: DataFrame, seam_rows: DataFrame) -> DataFrame:
    """Bigram texts of the joined corpus: interior pairs where they lie, plus the seam pairs."""
    n = F.size("tokens")
    exploded, bigram = pair_rows(adjacent_pairs(F.slice("tokens", 2, n - 2)))
    interior = tokenized.where(n >= 4).select(exploded).select(bigram.alias("bigram"))
    edges = _edge_pairs(layout, seam_rows).select(pair_text(F.col("word"), F.col("next_word")).alias("bigram"))
    return interior.unionByName(edges)


def concat_pairs_with_positions(tokenized: DataFrame, layout: DataFrame, seam_rows: DataFrame) -> DataFrame:
    """``pos, word, next_word`` for every token of the joined corpus but the last."""
    n = F.size("tokens")
    starts = layout.where(F.col("n") >= 4).select(*ORDER, ((F.col("g") - 1) + F.col("interior_before")).alias("p0"))
    inner = tokenized.where(n >= 4).select(
        *ORDER,
        F.posexplode(
            F.arrays_zip(
                F.slice("tokens", 2, n - 3).alias("word"), F.slice("tokens", 3, n - 3).alias("next_word")
            )
        ).alias("i", "pair"),
    )
    interior = inner.join(starts, ORDER).select(
        (F.col("p0") + 1 + F.col("i")).alias("pos"), F.col("pair")["word"].alias("word"), F.col("pair")["next_word"].alias("next_word")
    )
    return interior.unionByName(_edge_pairs(layout, seam_rows)).select(
        F.col("pos").cast("long").alias("pos"), "word", "next_word"
    )
