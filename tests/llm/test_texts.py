"""Operators on texts against brute force over small invented documents, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from martlet.llm import licenses, minhash, packing, quality, repeats, tokens, toxicity

ODD = [None, "", " \n\t", "one", "A b", "a  B", "x" * 70_000, "ab" * 400]


def frame(spark, texts, **more):
    """Documents with an extra column whose name an operator uses itself."""
    rows = [(k, t, "kept?") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def copies(seed=5, words=400):
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(words)]
    texts = []
    for size, times in ((150, 40), (90, 20), (40, 6), (200, 1), (7, 3)):
        base = [pick.choice(vocabulary) for _ in range(size)]
        for _ in range(times):
            text = list(base)
            for _ in range(pick.randint(0, max(1, size // 25))):
                text[pick.randrange(size)] = pick.choice(vocabulary)
            texts.append(" ".join(text))
    return texts + ODD + texts[:2]


def linked(texts, words):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part, strict=True)]


@pytest.mark.parametrize("block", [4096, 16])
def test_near_duplicates_equal_all_pairs(spark, block):
    texts = copies()
    found = minhash.near_duplicates(frame(spark, texts), 4, 0.8, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(linked(texts, 4)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_tables(spark, tmp_path):
    empty = frame(spark, ["x"]).where("false")
    assert minhash.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.without_repeats(empty).columns == empty.columns
    assert licenses.scan_licenses(empty).count() == 0
    assert quality.judge(empty, []).count() == 0
    assert toxicity.score_documents(empty, toxicity.Tagger()).count() == 0


@pytest.mark.parametrize("block", [16_384, 10])
def test_removed_repeats_equal_a_count_of_all_stretches(spark, block):
    pick, least = random.Random(3), 30
    word = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    passages = [word("abcdé", pick.randint(10, 90)) for _ in range(8)] + ["ab" * 40, "a" * 70]
    texts = [
        "".join(
            pick.choice(passages)[pick.randint(0, 9) : pick.randint(20, 99)] if pick.random() < 0.6 else word("abcdefgh ", pick.randint(1, 40))
            for _ in range(pick.randint(0, 8))
        )
        for _ in range(150)
    ] + [None, "", "a" * 3000, "xy" * 900]
    places = defaultdict(list)
    data = [(t or "").encode() for t in texts]
    for k, d in enumerate(data):
        for s in range(len(d) - least + 1):
            places[d[s : s + least]].append((k, s))
    covered = [np.zeros(len(d) + 1, np.int8) for d in data]
    for found in places.values():
        for k, s in found if len(found) > 1 else ():
            covered[k][s : s + least] = 1
    want = {
        k: (len(d), int(c.sum()), int((np.diff(c, prepend=0) == 1).sum()), bytes(b for b, x in zip(d, c, strict=False) if not x))
        for k, (d, c) in enumerate(zip(data, covered, strict=True))
    }
    got = repeats.remove_repeats(frame(spark, texts), least, block).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_interval_tree_names_the_maximal_repeat():
    # Suffixes of "xabcy" and "zabcw" from "abc" and "bc": only "abc" is preceded by different letters.
    suffixes = [(b"abcw", ord("z")), (b"abcy", ord("x")), (b"bcw", ord("a")), (b"bcy", ord("a"))]
    common = [0, 3, 0, 2]
    assert repeats.interval_tree(common, [b for _, b in suffixes], 2) == [(3, 0, 1)]


def test_interval_tree_lists_outer_repeats_with_all_their_suffixes():
    suffixes = [b"abcd1", b"abcd2", b"abcx", b"abz", b"q"]
    common = [0, *map(repeats.common_prefix, suffixes, suffixes[1:])]
    assert repeats.interval_tree(common, [1, 2, 3, 4, 5], 2) == [(4, 0, 1), (3, 0, 2), (2, 0, 3)]
    assert repeats.interval_tree(common, [1, 1, 3, 3, 5], 3) == [(3, 0, 2)]


def test_repeats_list_every_place_where_they_occur(spark):
    pick, least = random.Random(8), 30
    word = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    passages = [word(70) for _ in range(4)]
    cut = lambda p: p[pick.randint(0, 25) : pick.randint(45, 70)]
    data = [(word(pick.randint(1, 20)) + cut(pick.choice(passages)) + word(9) + cut(pick.choice(passages)) + word(5)).encode() for _ in range(40)]
    found = defaultdict(set)
    for r in repeats.find_repeats(frame(spark, [d.decode() for d in data]), least).collect():
        found[data[r.doc_id][r.start : r.start + r.length], r.repeat_id].add((r.doc_id, r.start))
    assert len({text for text, _ in found}) == len({name for _, name in found}) == len(found)
    found = {text: places for (text, _), places in found.items()}

    labels = []
    for d in data:
        starts, counts, values, _ = repeats.labels(np.frombuffer(d, np.uint8), least)
        labels.append(np.repeat(values, counts))
    expected, whole = 0, lambda places, length: all(len(set(labels[k][s : s + length - least + 1])) == 1 for k, s in places)
    for length in range(least, 71):
        places = defaultdict(set)
        for k, d in enumerate(data):
            for s in range(len(d) - length + 1):
                places[d[s : s + length]].add((k, s))
        for text, at in places.items():
            if text in found:
                assert found[text] == at
            around = [{data[k][s - 1] if s else -k - 1 for k, s in at}, {data[k][s + length] if s + length < len(data[k]) else -k - 1 for k, s in at}]
            if len(at) > 1 and min(map(len, around)) > 1 and whole(at, length):
                expected += 1
                assert text in found
    assert expected > 20


def test_text_statistics_equal_plain_counts(spark):
    texts = [*ODD, "a b c a b c d", "x\nx\n \ny x\nx", "1 2 3 4 1 2 3 9 2 3 4", "#a $b %% C!", *copies()[:5]]
    for r in quality.judge(frame(spark, texts), []).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_decision_list_finds_the_planted_threshold():
    values = np.random.default_rng(1).random((900, len(quality.FEATURES)))
    bad = values[:, 2] > 0.8
    rules = quality.cover(values, bad)
    assert rules and rules[0][0].feature == "symbol_share" and abs(rules[0][0].bound - 0.8) < 0.01


def test_tagger_scores_held_out_documents(spark):
    # Invented toxic words: "grubmok" and words that begin with "zlotz".
    pick = random.Random(9)
    text = lambda toxic: " ".join(
        pick.choice(["grubmok", f"zlotz{pick.randint(0, 99)}"]) if toxic and k % 20 == 7 else f"w{pick.randint(0, 300)}" for k in range(80)
    )
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    tagger = toxicity.learn_tagger(spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int"))
    texts = [r[1] for r in rows[300:]] + ODD
    scored = {r.doc_id: r for r in toxicity.score_documents(frame(spark, texts), tagger).collect()}
    assert [scored[k].score >= toxicity.THRESHOLD for k in range(len(texts))] == [r[2] == 1 for r in rows[300:]] + [False] * len(ODD)
    for k, r in scored.items():
        assert all(re.match("grubmok|zlotz", texts[k][s.start : s.end]) for s in r.spans)


def test_marginals_equal_a_sum_over_all_taggings():
    tagger = toxicity.Tagger({}, -1.0, (0.3, -0.5, 0.2, 0.9))
    places, potentials, n = [1, 4], [2.0, 0.7], 6
    total, toxic = 0.0, [0.0, 0.0]
    for tags in np.ndindex(*[2] * n):
        own = sum(tagger.bias * t for t in tags) + sum(p * tags[i] for i, p in zip(places, potentials, strict=True))
        weight = np.exp(own + sum(tagger.moves[2 * a + b] for a, b in zip(tags, tags[1:], strict=False)))
        total += weight
        toxic = [x + weight * tags[i] for x, i in zip(toxic, places, strict=True)]
    assert np.allclose(tagger.marginals(places, potentials, n), [x / total for x in toxic])


def test_license_sentences_follow_their_rules(spark):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0\nYou may not use this file except in compliance with the License.",
        "Released under the MIT License.", "MIT", *ODD,
    ]
    found = licenses.scan_licenses(frame(spark, texts)).collect()
    assert {(r.doc_id, r.license, len(r.sentence_ids), r.sentence) for r in found} == {(0, "Apache-2.0", 2, 1), (1, "MIT", 1, 0)}


def test_places_fill_sequences():
    pick = random.Random(2)
    for size in (8, 16, 64):
        for hot in (0, 500):
            counts = {n: pick.randint(0, 9) for n in range(1, size)} | {size // 2 + 1: hot}
            sequences, pieces = defaultdict(list), defaultdict(list)
            for length, first, last, skip, taken, sequence, offset in packing.place_lengths(counts, size):
                for rank in range(first, last + 1):
                    sequences[sequence + rank - first].append((offset, taken))
                    pieces[length, rank].append((skip, taken))
            ends = lambda parts: sum(t for _, t in parts) if all(a + t == b for (a, t), (b, _) in zip(sorted(parts), sorted(parts)[1:], strict=False)) else -1
            assert all(0 < ends(p) <= size for p in sequences.values())
            assert {k: ends(p) for k, p in pieces.items()} == {(n, r): n for n, c in counts.items() for r in range(c)}
            assert len(sequences) * size - sum(n * c for n, c in counts.items()) < 2 * size


def test_packed_pieces_rebuild_the_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, *copies()[:20]]
    pieces = packing.pack_documents(spark, frame(spark, texts), path, 64).collect()
    encoding = tiktoken.Encoding("check", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_json_ranks(path), special_tokens={})
    for k, text in enumerate(texts):
        ids = np.array([*encoding.encode_ordinary(text or ""), 0], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)) == ids
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.offset + p.length <= 64


@pytest.fixture(scope="module")
def encoder():
    return tokens.PrefixEncoder(tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_token_ids_equal_plain_merging(encoder):
    library = tiktoken.Encoding("check", pat_str=tokens.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    pick = random.Random(4)
    texts = ["a  b", "\n x", "it's 'll  's", "\t a b  　c", "aaaa" * 50, " " * 9 + "z", "x ", "Größe, naïve!"]
    texts += ["".join(pick.choice(" \n\tabe'sé1! tion") for _ in range(pick.randint(0, 40))) for _ in range(400)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


def test_edits_keep_the_table_right(encoder):
    pick = random.Random(6)
    letters = lambda n: bytes(pick.choice(b"etaoinsh ") for _ in range(n))
    for _ in range(100):
        text = tokens.EditableText(encoder, letters(30))
        text.append(letters(60))
        start = pick.randint(0, 90)
        text.replace(start, pick.randint(start, 90), letters(pick.randint(0, 9)))
        assert text.ids() == encoder.tokens(encoder.extend(text.data, []))


MIT = """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
APACHE = """# Copyright 2020 A. Author. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""
BSD = """Copyright (c) 2020, A. Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_NAMES = """
3. Neither the name of Example Works, Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GNU = """/* This {what} is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{stop} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This {what} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. */"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def test_usual_licence_texts_are_recognised(spark):
    gnu = lambda what, name, version, old: GNU.format(what=what, name=name, version=version, mark=";" if old else ":", stop=";" if old else ",")
    texts = {
        MIT: ["MIT"], APACHE: ["Apache-2.0"], BSD: ["BSD-2-Clause"], BSD + BSD_NAMES: ["BSD-3-Clause"], ISC: ["ISC"], MPL: ["MPL-2.0"],
        gnu("program", "", "2", True): ["GPL-2.0"], gnu("program", "", "3", False): ["GPL-3.0"],
        gnu("library", "Lesser ", "2.1", True): ["LGPL-2.1"], gnu("program", "Affero ", "3", False): ["AGPL-3.0"],
        "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "some words\nReleased under the MIT License.\nmore words": ["MIT"], "Some words.\nAll rights reserved.": ["Proprietary"],
        gnu("program", "", "2", True) + "\n\n" + gnu("program", "", "3", True): ["GPL-2.0", "GPL-3.0"],
        "This is not the usual\nlicence text.": [],
    }
    found = defaultdict(list)
    for r in licenses.scan_licenses(frame(spark, texts)).collect():
        found[r.doc_id].append(r.license)
    assert [sorted(found[k]) for k in range(len(texts))] == list(texts.values())


def test_spans_stand_where_the_word_does():
    # Separators that aren't white space belong to the word around them.
    tagger = toxicity.Tagger({feature: 9.0 for feature in toxicity.word_features("grub")}, -6.0)
    for text in ("a\x1cb c grub d e", "a b\tc grub d e", "é\x1fb c grub"):
        assert [text[s["start"] : s["end"]] for s in tagger.read(text)[1]] == ["grub"]
