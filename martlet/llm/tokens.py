"""Byte-level BPE: vocabularies, and encoding by a table of the last token of every byte prefix.

A piece of text (one match of the split pattern) is encoded left to right. For each byte prefix the
table holds the single token that the prefix's encoding ends with: a token ``t`` ending there whose
own merges rebuild it, and which the merges leave beside the last token of the prefix before it. The
encoding of the piece is read off backwards. Because every prefix is in the table, appended bytes
only add entries, and an edit only recomputes the entries behind it.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(PATTERN)
_ODD_SPACE = re.compile(r" (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def read_json_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in a ``tokenizers`` JSON file, without its special tokens."""
    with open(path, encoding="utf-8") as lines:
        model = json.load(lines)
    # Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(shown[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}


class PrefixEncoder:
    """Encodes bytes by ranks as repeated merging of the lowest-ranked neighbours would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.longest = max(map(len, ranks))
        self._none = len(self.token_bytes)  # above every rank
        self._split: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._beside: dict[tuple[bytes, bytes], bool] = {}
        self._reach: dict[bytes, int] = {}  # length of the longest token that ends with three given bytes
        for token in ranks:
            if len(token) > 2:
                self._reach[token[-3:]] = max(len(token), self._reach.get(token[-3:], 0))
        self._stretches: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; none for single bytes and tokens that merging never makes."""
        if token in self._split:
            return self._split[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, self._none) for a, b in zip(parts, parts[1:], strict=False)]
            lowest = min(ranked)
            if lowest == self._none:
                break
            k = ranked.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        found = self._split[token] = tuple(parts) if len(parts) == 2 else None
        return found

    def _stands(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves the two tokens side by side.

        Their merges are undone, latest first; if the parts that then touch could have merged before
        the undone merge took place, they would have, and the two tokens never arise.
        """
        pair = before, token
        found = self._beside.get(pair)
        if found is not None:
            return found
        if len(self._beside) > 500_000:
            self._beside.clear()
        left, right, limit, ranks = before, token, self._none, self.ranks
        while True:
            across = ranks.get(left + right, self._none)
            if across < limit and self._halves(left + right) == (left, right):
                found = False
                break
            if len(left) == len(right) == 1:
                found = True
                break
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                limit, left = ranks[left], self._halves(left)[1]
            else:  # of equal merges the left one comes first
                limit, right = ranks[right] + 1, self._halves(right)[0]
        self._beside[pair] = found
        return found

    def extend(self, data: bytes, lasts: list[bytes], start: int | None = None) -> list[bytes]:
        """Complete ``lasts``, the last token of each prefix of ``data`` from length 1, from ``start`` on."""
        del lasts[len(lasts) if start is None else start :]
        ranks, reach, beside = self.ranks, self._reach, self._beside
        for end in range(len(lasts) + 1, len(data) + 1):
            for begin in range(max(0, end - reach.get(data[max(0, end - 3) : end], 2)), end):
                token = data[begin:end]
                if token not in ranks or (end - begin > 1 and not self._halves(token)):
                    continue
                if not begin or beside.get((lasts[begin - 1], token)) or self._stands(lasts[begin - 1], token):
                    lasts.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return lasts

    def tokens(self, lasts: list[bytes]) -> list[int]:
        """The ids that the table's longest prefix encodes to."""
        out, end = [], len(lasts)
        while end:
            out.append(self.ranks[lasts[end - 1]])
            end -= len(lasts[end - 1])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token itself stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.tokens(self.extend(piece, []))

    def _encode_stretch(self, text: str) -> bytes:
        """Ids of a stretch, remembered for as long as it keeps coming up."""
        ids = self._older.get(text)
        if ids is None:
            pieces = _PIECES.findall(text)
            if len(pieces) == 1:
                ids = array("I", self.encode_piece(text.encode("utf-8", "replace"))).tobytes()
            else:
                ids = b"".join(self._stretches.get(p) or self._encode_stretch(p) for p in pieces)
        if len(text) < 64:
            if len(self._stretches) >= 350_000:
                self._older, self._stretches = self._stretches, {}
            self._stretches[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        The split pattern always cuts before a space that a visible character follows, so the
        stretches between such cuts are encoded on their own and remembered.
        """
        if not text:
            return b""
        if _ODD_SPACE.search(text):
            stretches = re.split(r"(?= \S)", text)
        else:
            first, *rest = text.split(" ")
            stretches = [first, *[" " + w for w in rest]]
        return b"".join([self._stretches.get(s) or (self._encode_stretch(s) if s else b"") for s in stretches])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EditableText:
    """A piece with its table of last tokens, kept right through appends and edits."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self._lasts = encoder.extend(data, [])

    def append(self, more: bytes) -> None:
        self.data += more
        self.encoder.extend(self.data, self._lasts)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; the table before ``start`` stays, and so
        does the table behind the edit from the first place where the tokens fall as before."""
        old, shift = self._lasts, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        lasts, same, reach = old[:start], 0, self.encoder.longest
        while len(lasts) < len(self.data):
            n = len(lasts) + 1
            self.encoder.extend(self.data[:n], lasts)
            # A last token depends on the entries and bytes of one longest token before it.
            same = same + 1 if n - shift > end and lasts[-1] == old[n - shift - 1] else 0
            if same >= reach:
                lasts += old[n - shift :]
        self._lasts = lasts

    def ids(self) -> list[int]:
        return self.encoder.tokens(self._lasts)


_encoders: dict[str, PrefixEncoder] = {}


def shared_encoder(name: str) -> PrefixEncoder:
    """The encoder of a rank file sent with ``addFile``, built once in each Python worker."""
    if name not in _encoders:
        _encoders[name] = PrefixEncoder(read_ranks(SparkFiles.get(name)))
    return _encoders[name]


def encode_documents(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: doc_id, ids (little-endian unsigned 32-bit) and the bytes they decode to.

    Null and empty texts have no ids. Rows are encoded one by one, so repeated rows stay repeated;
    columns other than the id and the text are ignored.
    """
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(name)
        for rows in batches:
            ids = [encoder.encode(t or "") for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": list(map(encoder.decode, ids))})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, ids binary, decoded binary")
