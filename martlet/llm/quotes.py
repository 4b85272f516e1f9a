"""Conversations from messages that quote one another.

Each line of a message has a quote level (its leading ``>`` marks), and consecutive lines of one level
are a passage. Passages and lines are normalised and hashed; quoted ones are looked up among those that
messages of the same mailbox wrote themselves. A whole passage of one message alone counts most, then
single lines that one message alone wrote, so greetings and signatures lead nowhere. If the message
answered directly is missing, the next deeper quote with a source counts. Only a reply without any of
these goes to the earliest message with the same passage. Following these links to their start gives
each message its conversation and its depth, and its text is returned without quotes.

Everything is DataFrame operations. A line that very many messages quote meets one row in the lookup,
so its rows can be split over tasks. Null texts have no lines; a message without a known quote starts
a conversation. Repeated rows are returned as often as they come. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.workspace import ensure_checkpoint_dir

_MARKS = "^(?:[ \\t]*>)+[ \\t]?"
#: The line that mail programs put above a quote, in four languages.
_ATTRIBUTION = "^(On|Am|Le|El) .*(wrote|schrieb.*|a écrit|escribió) ?:\\s*$"
_KEY = ["mailbox", "message_id"]


def normalised(line: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(line), "[^\\p{L}\\p{N}]+", " "))


def own_text(text: Column) -> Column:
    """The text without quoted lines, the lines announcing them, and blank lines around what is left."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.rlike(x, F.lit(_MARKS)) & ~F.rlike(x, F.lit(_ATTRIBUTION)))
    return F.btrim(F.array_join(kept, "\n"), F.lit(" \t\r\n"))


def _lines(text: Column) -> Column:
    """Level and normalised words of each line, without blank lines and those announcing a quote."""
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, _MARKS, 0)
        said = F.substr(x, F.length(marks) + 1)
        return F.struct(
            F.regexp_count(marks, F.lit(">")).alias("level"),
            F.when(~F.rlike(said, F.lit(_ATTRIBUTION)), normalised(said)).alias("words"),
        )

    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["words"] != "")


def quote_links(messages: DataFrame) -> DataFrame:
    """The messages that each message quotes: mailbox, message_id, level, source_id and what shows it.

    ``n_passages`` and ``n_lines`` count the quotes that only the source wrote, ``n_repeated`` the passages
    that others wrote after it as well.
    """
    starts = F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (F.get("lines", i)["level"] != F.get("lines", i - 1)["level"])
    )
    passages = (
        messages.select(*_KEY, "sent", _lines(F.col("text")).alias("lines")).where("size(lines) > 0")
        .select(*_KEY, "sent", "lines", starts.alias("starts"))
        .select(*_KEY, "sent", F.explode(F.transform("starts", lambda s, k: F.slice(
            "lines", s + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - s
        ))).alias("passage"))
    )
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.xxhash64(F.array_join("passage.words", " ")).alias("hash")))
    single = F.transform("passage.words", lambda w: F.struct(F.lit(False).alias("whole"), F.xxhash64(w).alias("hash")))
    pieces = passages.select(*_KEY, "sent", F.col("passage")[0]["level"].alias("level"), F.inline(F.concat(whole, single)))
    writer = F.struct("sent", "message_id")
    writers = pieces.where("level = 0").groupBy("mailbox", "whole", "hash").agg(F.min(writer).alias("source"), F.max(writer).alias("last"))
    writers = writers.select("mailbox", "whole", "hash", "source", (F.col("source") == F.col("last")).alias("alone")).where("whole OR alone")
    return (
        pieces.where("level > 0").join(writers, ["mailbox", "whole", "hash"])
        .where(F.col("source") < writer)
        .groupBy(*_KEY, "level", F.col("source.message_id").alias("source_id"))
        .agg(
            F.count_if(F.expr("whole AND alone")).alias("n_passages"), F.count_if(~F.col("whole")).alias("n_lines"),
            F.count_if(~F.col("alone")).alias("n_repeated"),
        )
    )


def link_conversations(messages: DataFrame) -> DataFrame:
    """Messages (mailbox, message_id, sent, author, text) as turns of conversations.

    Returns one row per message: mailbox, conversation_id (the id of its first message), depth (replies
    since then, missing messages included), message_id, parent_id, sent, author and text without quotes. Sorted by
    conversation_id, depth, sent and message_id, the rows read in the order of the replies.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.select("mailbox", "message_id", "sent", "author", "text")
    parents = (
        quote_links(messages).groupBy(*_KEY)
        .agg(F.max_by(F.struct("source_id", "level"), F.struct(
            F.expr("n_passages + n_lines > 0"), -F.col("level"), "n_passages", "n_lines", "n_repeated", "source_id"
        )).alias("parent"))
        .select(*_KEY, F.col("parent.source_id").alias("parent_id"), F.col("parent.level").cast("long").alias("level"))
        .checkpoint()
    )
    # Each round doubles the distance that a link spans. Links that end at a first message are settled,
    # so long conversations do not send the short ones through further rounds.
    moving = parents.select(*_KEY, F.col("parent_id").alias("up"), F.col("level").alias("depth"))
    links = moving.limit(0)
    while True:
        above = moving.unionByName(links).select(
            "mailbox", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more")
        )
        joined = moving.join(above, ["mailbox", "up"], "left").select(
            *_KEY, F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ).checkpoint()
        links = links.unionByName(joined.where("NOT moved").drop("moved"))
        moving = joined.where("moved").drop("moved")
        if moving.isEmpty():
            break
    # Quotes go before the joins, which then shuffle each text only once.
    return (
        messages.withColumn("text", own_text(F.col("text"))).join(parents.drop("level"), _KEY, "left").join(links, _KEY, "left")
        .select(
            "mailbox", F.coalesce("up", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
            "message_id", "parent_id", "sent", "author", "text",
        )
    )
