"""The prefix tree equals one built by plain loops over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from martlet.llm import prefixes

SCHEMA = "conv_id long, messages array<struct<role string, text string>>, depth int"


def _expected(rows):
    rows = {c: [(m[0] or "", m[1] or "") if m else ("", "") for m in messages or []] for c, messages, _ in rows}
    members = defaultdict(list)
    for conv_id, messages in sorted(rows.items()):
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(conv_id)
    found = set()
    for node, convs in members.items():
        below = [k for k in members if k[: len(node)] == node]
        children = {k: sum(j[:-1] == k and j != () for j in below) for k in below}
        ends = ",".join(str(c) for c in convs if len(rows[c]) == len(node))
        found.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], sum(not n for n in children.values()),
            sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("cells", [prefixes.SKETCH_CELLS, 5])
def test_tree_equals_plain_loops(spark, monkeypatch, cells):
    monkeypatch.setattr(prefixes, "SKETCH_CELLS", cells)
    monkeypatch.setattr(prefixes, "_IDS", 8)
    # Invented chat turns from few texts, so that many conversations open alike.
    dice, texts = random.Random(3), ["", None, "hé", "how are you?", "x" * 3000, "\x00", "fine"]
    rows = [(k * 7 % 1001, [(dice.choice(["user", None]), dice.choice(texts)) for _ in range(dice.randint(0, 4))], 1) for k in range(120)]
    rows += [(2000 + k, rows[3][1], 1) for k in range(40)] + [(3000, None, 1), (-5, [("user", "only here"), ("a", "b")], 1), (3001, [None], 1)]
    found = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) > 100
    assert {tuple(r) for r in found} == _expected(rows) and len(found) == len(_expected(rows))


def test_no_conversations_have_no_tree(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    # Invented turns with nulls, ties and a repeated row.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 1, "user", None)]
    found = prefixes.gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(m) for m in r.messages] for r in found} == {
        1: [("", "a"), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "")]
    }
