"""Word and bigram counts against a brute-force single-string computation.

The brute force joins every decoded ``.txt`` member into one Python string exactly as the
definition says and splits it; the Spark jobs never build that string.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.operators import tokens as tok
from martlet.plans import text
from martlet.sources.archives import quarantined_members, text_members, unpack_archives
from martlet.sources.tables import TEXT_ARCHIVES_SCHEMA
from tests.conftest import data_dir
from martlet.sources.workspace import shared_root


def _members_py(archives):
    docs = []
    for path, content in sorted(archives):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir() or not info.filename.endswith(".txt"):
                    continue
                try:
                    docs.append(zf.read(info).decode("utf-8"))
                except UnicodeDecodeError:
                    continue
    return docs


def _normalize(doc: str) -> str:
    return re.sub(r"\s+", " ", doc).lower()


def _strip(t: str) -> str:
    return re.sub(r"[^a-z ']", "", t)


def brute_concat_tokens(archives) -> list[str]:
    return _strip("".join(_normalize(d) for d in _members_py(archives))).split(" ")


def brute_document_tokens(archives) -> list[list[str]]:
    return [_strip(_normalize(d)).split(" ") for d in _members_py(archives)]


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives_df(spark, archives):
    rows = [(p, None, len(c), c) for p, c in archives]
    return spark.createDataFrame(rows, TEXT_ARCHIVES_SCHEMA)


def _members_df(spark, archives):
    return text_members(unpack_archives(_archives_df(spark, archives)))


def _sample_archives(scale: str):
    table = pq.read_table(f"{data_dir(scale)}/text_archives.parquet", columns=["path", "content"])
    return list(zip(table.column("path").to_pylist(), table.column("content").to_pylist()))


# Invented members exercising fused boundaries, empty and one-token members, skipped names,
# a no-break space, accented letters, an apostrophe and bytes that are not UTF-8.
EDGE_ARCHIVES = [
    (
        "file:/corpus/a.zip",
        _zip(
            [
                ("a.txt", "The cat, 42 cats".encode()),
                ("b.txt", "the well-known cat ".encode()),
                ("c.md", b"skipped"),
                ("D.TXT", b"skipped too"),
            ]
        ),
    ),
]

MORE_EDGE_ARCHIVES = [
    ("file:/corpus/b.zip", _zip([("dir/", b""), ("x.txt", b""), ("y.txt", b"solo"), ("z.txt", "café don't  stop".encode())])),
    ("file:/corpus/c.zip", _zip([("bad.txt", b"\xff\xfe broken"), ("one.txt", b"word"), ("two.txt", b" lead trail ")])),
    ("file:/corpus/d.zip", _zip([("only.txt", b"tail")])),
]


def test_edge_fixture_concat_and_document_modes(spark):
    members = _members_df(spark, EDGE_ARCHIVES)
    words = {r["word"]: r["count"] for r in text.word_counts(members, "concat").collect()}
    assert words == {"the": 1, "cat": 2, "": 2, "catsthe": 1, "wellknown": 1}
    bigrams = {r["bigram"]: r["count"] for r in text.bigram_counts(members, "concat").collect()}
    assert bigrams == {"cat ": 2, "the cat": 1, " catsthe": 1, "catsthe wellknown": 1, "wellknown cat": 1}
    doc_words = text.word_counts(members, "document").agg(F.sum("count")).first()[0]
    assert doc_words == 8
    no_empty = text.word_counts(members, "document", keep_empty=False).agg(F.sum("count")).first()[0]
    assert no_empty == 6
    assert text.bigram_counts(members, "document").agg(F.sum("count")).first()[0] == 6
    assert text.bigram_counts(members, "document", keep_empty=False).agg(F.sum("count")).first()[0] == 4


@pytest.mark.parametrize("archives", [EDGE_ARCHIVES, MORE_EDGE_ARCHIVES, EDGE_ARCHIVES + MORE_EDGE_ARCHIVES])
def test_concat_mode_matches_single_string(spark, archives):
    members = _members_df(spark, archives)
    tokens = brute_concat_tokens(archives)
    got_words = Counter({r["word"]: r["count"] for r in text.word_counts(members, "concat").collect()})
    assert got_words == Counter(tokens)
    pairs = [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
    got_pairs = Counter({r["bigram"]: r["count"] for r in text.bigram_counts(members, "concat").collect()})
    assert got_pairs == Counter(pairs)
    positioned = sorted((r["pos"], r["word"], r["next_word"]) for r in text.next_word_pairs(members).collect())
    assert positioned == [(i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:]))]


def test_no_text_member_counts_one_empty_word(spark):
    members = _members_df(spark, [("file:/corpus/e.zip", _zip([("a.md", b"x")]))])
    assert [(r["word"], r["count"]) for r in text.word_counts(members, "concat").collect()] == [("", 1)]
    assert text.bigram_counts(members, "concat").count() == 0


def test_quarantine_lists_undecodable_members(spark):
    unpacked = unpack_archives(_archives_df(spark, MORE_EDGE_ARCHIVES))
    bad = [(r["path"], r["member"]) for r in quarantined_members(unpacked).collect()]
    assert bad == [("file:/corpus/c.zip", "bad.txt")]
    indexes = sorted((r["path"], r["member_index"]) for r in text_members(unpacked).collect())
    assert ("file:/corpus/b.zip", 1) in indexes and ("file:/corpus/b.zip", 0) not in indexes


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    archives = _sample_archives("sf0.01")
    members, _ = text.stage_members(spark, text.load(spark, medium_dir, "text_archives")[0], f"{shared_root(spark)}/tests-stage")
    tokens = brute_concat_tokens(archives)
    got = Counter({r["word"]: r["count"] for r in text.word_counts(members, "concat").collect()})
    assert got == Counter(tokens)
    pairs = Counter(f"{a} {b}" for a, b in zip(tokens, tokens[1:]))
    got_pairs = Counter({r["bigram"]: r["count"] for r in text.bigram_counts(members, "concat").collect()})
    assert got_pairs == pairs
    docs = brute_document_tokens(archives)
    got_doc = Counter({r["word"]: r["count"] for r in text.word_counts(members, "document").collect()})
    assert got_doc == Counter(t for d in docs for t in d)
    totals = {r["mode"]: r.asDict() for r in text.corpus_totals(members).collect()}
    assert totals["concat"]["total_words"] == len(tokens)
    assert totals["concat"]["total_bigrams"] == len(tokens) - 1
    assert totals["document"]["total_words"] == sum(len(d) for d in docs)
    assert totals["document"]["total_bigrams"] == sum(len(d) - 1 for d in docs)
    assert totals["document"]["documents"] == len(docs)
    assert totals["concat"]["total_words"] <= totals["document"]["total_words"]


def test_seams_are_the_fused_tokens(spark):
    archives = EDGE_ARCHIVES + MORE_EDGE_ARCHIVES
    members = _members_df(spark, archives)
    seams = [(r["seam"], r["token"], r["members"]) for r in text.corpus_seams(members).orderBy("seam").collect()]
    # a.txt|b.txt fuse "cats"+"the"; b.txt's trailing "" fuses with x.txt "", y.txt "solo" and
    # z.txt's first token; z.txt's last token fuses with one.txt "word" and two.txt's leading "";
    # two.txt's trailing "" fuses with d.zip's "tail".
    assert seams == [(0, "catsthe", 2), (1, "solocaf", 4), (2, "stopword", 3), (3, "tail", 2)]


def test_top_terms_rank_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    rows = [(r["rank"], r["word"], r["count"]) for r in text.top_terms(counts, "word", 3).collect()]
    assert rows == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_heavy_hitters_bounds(spark, medium_dir):
    members, _ = text.stage_members(spark, text.load(spark, medium_dir, "text_archives")[0], f"{shared_root(spark)}/tests-hh")
    tokenized = tok.with_tokens(members)
    exact = {r["word"]: r["count"] for r in tok.document_word_counts(tokenized).collect()}
    n = sum(exact.values())
    from martlet.operators.approx import heavy_hitters

    approx = {r["word"]: r["count"] for r in heavy_hitters(tokenized.select(F.explode("tokens").alias("word")), "word", 20, capacity=200).collect()}
    assert len(approx) == 20
    for word, est in approx.items():
        assert abs(exact[word] - est) <= n / 201 + 1
    kth = sorted(exact.values(), reverse=True)[19]
    must = [w for w, c in exact.items() if c > kth + 2 * n / 201]
    assert set(must) <= set(approx)


def _members_with_keys(archives):
    out = []
    for path, content in sorted(archives):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for index, info in enumerate(zf.infolist()):
                if info.is_dir() or not info.filename.endswith(".txt"):
                    continue
                try:
                    out.append((path, index, info.filename, zf.read(info).decode("utf-8")))
                except UnicodeDecodeError:
                    continue
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_normalize_and_tokens_match_python(spark, scale):
    archives = _sample_archives(scale)
    expected = _members_with_keys(archives)
    members = _members_df(spark, archives)
    assert sorted(tuple(r) for r in members.collect()) == sorted(expected)
    normalized = {(r["path"], r["member_index"]): r["normalized"] for r in text.normalized_documents(members).collect()}
    assert normalized == {(p, i): _strip(_normalize(t)) for p, i, _, t in expected}
    tokens = sorted((r["path"], r["member_index"], r["pos"], r["token"]) for r in text.document_tokens(members).collect())
    assert tokens == sorted(
        (p, i, pos, tok_) for p, i, _, t in expected for pos, tok_ in enumerate(_strip(_normalize(t)).split(" "))
    )
    pairs = Counter({r["bigram"]: r["count"] for r in text.bigram_counts(members, "document").collect()})
    docs = brute_document_tokens(archives)
    assert pairs == Counter(f"{a} {b}" for d in docs for a, b in zip(d, d[1:]))
    no_empty = Counter({r["bigram"]: r["count"] for r in text.bigram_counts(members, "document", keep_empty=False).collect()})
    kept = [[t for t in d if t] for d in docs]
    assert no_empty == Counter(f"{a} {b}" for d in kept for a, b in zip(d, d[1:]))


def brute_seams(archives):
    """Fused tokens from character ranges: a member takes part in a token of the joined text
    when its range [start, end] touches the token's range [a, stop] (stop = index of the space
    that ends the token), which also counts members contributing an empty piece."""
    docs = [_strip(_normalize(d)) for d in _members_py(archives)]
    joined = "".join(docs)
    spans, pos = [], 0
    for d in docs:
        spans.append((pos, pos + len(d)))
        pos += len(d)
    out, a = [], 0
    for stop in [i for i, ch in enumerate(joined) if ch == " "] + [len(joined)]:
        members = sum(1 for s, e in spans if s <= stop and e >= a)
        if members > 1:
            out.append((joined[a:stop], members))
        a = stop + 1
    return [(i, t, m) for i, (t, m) in enumerate(out)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seams_match_character_ranges(spark, scale):
    archives = _sample_archives(scale)
    members = _members_df(spark, archives)
    got = sorted((r["seam"], r["token"], r["members"]) for r in text.corpus_seams(members).collect())
    assert got == brute_seams(archives)


def test_seams_brute_force_agrees_on_edge_archives(spark):
    archives = EDGE_ARCHIVES + MORE_EDGE_ARCHIVES
    got = sorted((r["seam"], r["token"], r["members"]) for r in text.corpus_seams(_members_df(spark, archives)).collect())
    assert got == brute_seams(archives)


def test_top_words_match_brute_force(spark):
    archives = _sample_archives("sf0.01")
    members = _members_df(spark, archives)
    counts = Counter(brute_concat_tokens(archives))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r["word"], r["count"]) for r in text.top_terms(text.word_counts(members, "concat"), "word", 20).orderBy("rank").collect()]
    assert got == expected
