"""Streaming micro-batch handlers are idempotent: replaying a batch (as after a crash between
its writes and the checkpoint commit) leaves every output unchanged."""

from __future__ import annotations

import io
import zipfile

import pytest

from martlet.plans.common import load
from martlet.sources.tables import TEXT_ARCHIVES_SCHEMA
from martlet.streaming import archives as archive_stream


def _zip(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.txt", text)
    return buf.getvalue()


def test_count_batch_replay_and_same_path(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    # Invented archives; the second batch repeats the first archive's path.
    batch0 = spark.createDataFrame([("file:/in/a.zip", None, 3, _zip("x y x"))], TEXT_ARCHIVES_SCHEMA)
    batch1 = spark.createDataFrame(
        [("file:/in/a.zip", None, 3, _zip("x y x")), ("file:/in/b.zip", None, 3, _zip("y z"))], TEXT_ARCHIVES_SCHEMA
    )
    archive_stream.count_batch(spark, batch0, 0, state)
    archive_stream.count_batch(spark, batch1, 1, state)
    archive_stream.count_batch(spark, batch1, 1, state)
    got = {r["word"]: r["count"] for r in archive_stream.read_word_counts(spark, state).collect()}
    assert got == {"x": 2, "y": 2, "z": 1}
