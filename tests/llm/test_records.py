"""Web archives, vectors and quoting messages: round trips and brute force over small invented rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from martlet.llm import lattice, quotes, warc


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>" + f"line {k} of a page " * 90 + "</p>" for k in range(30)]
    rows = [(k, f"http://example.org/{k}\r\né", h, "x") for k, h in enumerate([*html, *html[:9], None, "", "é", "é"])]
    pages = spark.createDataFrame([*rows, (99, None, html[0], "x")], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    data = {r[0]: (r[2] or "").encode() for r in [*rows, (99, None, html[0])]}
    latest = {d: max(k for k, x in data.items() if x == d) for d in data.values() if len(d) >= warc.REVISIT_BYTES}
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert sorted(r.page_id for r in found) == sorted(data)
    for r in found:
        payload, response = data[r.page_id], latest.get(data[r.page_id], r.page_id)
        revisit = response != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", response) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert bytes(r.payload) == (b"" if revisit else payload)


def test_an_archive_starts_with_its_dictionary(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"<p>{k} {'common text ' * 40}</p>") for k in range(60)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    content = bytes(spark.read.format("binaryFile").load(f"{tmp_path}/archives").first().content)
    assert content[:4] == b"\x5d\x2a\x4d\x18" and len(list(warc.parse_archive(content))) == 60


@pytest.mark.parametrize("block", [4096, 8])
def test_vectors_equal_all_pairs(spark, block):
    random = np.random.default_rng(3)
    base = random.standard_normal((12, 32))
    x = np.concatenate([b + random.standard_normal((n, 32)) * 0.12 for b, n in zip(base, [1, 2, 30, 5, 1, 9, 1, 1, 3, 1, 1, 1], strict=True)])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] * 32, [1.0] * 3, x[0].tolist()]
    rows = [(k, v, 1) for k, v in enumerate([*x.tolist(), *odd])]
    found = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int"), 0.95, block).collect()}
    assert len(found) == len(rows)
    all_x = np.array([*x, x[0]])
    ids = [*range(len(x)), len(rows) - 1]
    unit = all_x / np.linalg.norm(all_x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = near.sum(axis=1) - 1
    got = np.array([found[k].n_links for k in ids])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(len(x), len(rows) - 1))


@pytest.mark.parametrize("cosine", [0.8, 0.9])
def test_isolated_pairs_are_found_in_a_large_loose_topic(spark, cosine):
    random = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic, pairs = unit(random.standard_normal(64)), 100
    x = unit(np.sqrt(cosine) * topic + np.sqrt(1 - cosine) * unit(random.standard_normal((1500, 64))))
    x = np.concatenate([x, unit(x[:pairs] + 0.28 * unit(random.standard_normal((pairs, 64))))])
    near = x @ x.T >= 0.95
    want = near.sum(axis=1) - 1
    assert want.sum() >= 2 * pairs
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in lattice.near_vectors(rows, 0.95, 16).collect()}
    got = np.array([found[k] for k in range(len(x))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum(), (got.sum(), want.sum())


def test_messages_return_in_the_order_of_their_replies(spark):
    # Invented messages: 2 answers 1, 3 answers 2 and carries its quote, 4 answers 1, 5 quotes nobody known.
    rows = [
        ("m", 1, 10, "ann", "Shall we meet?\nAt noon, maybe."), ("m", 2, 11, "bob", "On Monday Ann wrote:\n> Shall we meet?\n> At noon, maybe.\n\nYes."),
        ("m", 3, 12, "ann", "> > Shall we meet?\n> Yes.\n\nGood!"), ("m", 4, 13, "cid", ">shall we  MEET\nNot me."),
        ("m", 5, 14, "dan", "> who knows\nHello"), ("m", 6, 15, "eve", None), ("other", 7, 16, "eve", "> Shall we meet?\nWhere?"),
    ]
    found = quotes.link_conversations(spark.createDataFrame(rows, "mailbox string, message_id long, sent long, author string, text string"))
    assert {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in found.collect()} == {
        1: (1, 0, None, "Shall we meet?\nAt noon, maybe."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good!"), 4: (1, 1, 1, "Not me."),
        5: (5, 0, None, "Hello"), 6: (6, 0, None, None), 7: (7, 0, None, "Where?"),
    }
