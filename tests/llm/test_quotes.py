"""Long and short reply chains together; all messages are made up for the test."""

from martlet.llm.quotes import link_conversations


def test_chains_of_different_lengths(spark):
    lengths = {"long": 21, "pair": 2, "single": 1}
    rows = [
        (box, k, k, "ann", (f"> {box} line {k - 1}\n\n" if k else "") + f"{box} line {k}")
        for box, n in lengths.items() for k in range(n)
    ]
    messages = spark.createDataFrame(rows, "mailbox string, message_id long, sent int, author string, text string")
    found = link_conversations(messages).select("mailbox", "message_id", "conversation_id", "depth", "parent_id", "text")
    expected = [(box, k, 0, k, k - 1 if k else None, f"{box} line {k}") for box, n in lengths.items() for k in range(n)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def linked(spark, texts):
    rows = [("box", k, k, "ann", text) for k, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "mailbox string, message_id long, sent int, author string, text string")
    return {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in link_conversations(messages).collect()}


def test_repeated_signatures_do_not_attract_replies(spark):
    signature = "Best wishes\nAnn\nExample Street 1"
    mails = [f"Plan {k} is ready\nPlease read page {k}\n{signature}" for k in range(9)]
    quoted = "\n".join(f"> {line}" for line in mails[8].split("\n"))
    part = "\n".join(f"> {line}" for line in mails[7].split("\n")[1:])
    found = linked(spark, [*mails, f"{quoted}\n\nDone", f"{part}\n\nRead", "> Best wishes\n> Ann\n\nWho?"])
    assert [found[k] for k in (9, 10, 11)] == [(8, 1, 8), (7, 1, 7), (11, 0, None)]


def test_a_deeper_quote_bridges_a_missing_message(spark):
    found = linked(spark, ["Shall we meet?", "> > Shall we meet?\n> On Monday, then\n\nFine", "> Fine\n\nSee you"])
    assert found == {0: (0, 0, None), 1: (0, 2, 0), 2: (0, 3, 1)}
