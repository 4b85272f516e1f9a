"""Zip archives of text members, unpacked on the executors.

A zip file cannot be split, so each archive is unpacked whole by one Python task
(``mapInPandas``); parallelism comes from the number of archives. The scan's split size bounds
how many archives one Arrow batch carries, and output is yielded archive by archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = "path string, member_index int, member string, text string, error string"

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_archive_files(spark, path: str) -> DataFrame:
    """Zip files under ``path`` (recursively) as ``path, modification_time, length, content`` rows,
    the same shape as a stored archive table. A single file is limited to 2 GiB by the source."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def unpack_archives(archives: DataFrame) -> DataFrame:
    """All ``.txt`` members of ``(path, content)`` archive rows, with an ``error`` column that is
    null for decoded members and says why for the rest.

    The unpacking function is defined here, not at module level, so that it is shipped to the
    executors by value and they need not import this package.
    """

    def _unzip_batches(batches):
        """Yield each archive in frames of bounded size: every ``.txt`` member (case-sensitive suffix, directories
        skipped) decoded as strict UTF-8, or an error row when it does not decode."""
        import io
        import zipfile
        import zlib

        import pandas as pd

        most_bytes = 16 << 20  # of text in one frame
        columns = ["path", "member_index", "member", "text", "error"]

        def frame(rows):
            out = pd.DataFrame(rows, columns=columns)
            out["member_index"] = out["member_index"].astype("Int32")
            return out

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                except (zipfile.BadZipFile, TypeError, ValueError):
                    yield frame([(path, None, None, None, "not a readable zip archive")])
                    continue
                with archive:
                    for index, info in enumerate(archive.infolist()):
                        name = info.filename
                        if info.is_dir() or not name.endswith(".txt"):
                            continue
                        try:
                            data = archive.read(info)
                            rows.append((path, index, name, data.decode("utf-8"), None))
                            size += len(data)
                        except UnicodeDecodeError:
                            rows.append((path, index, name, None, "invalid utf-8"))
                        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                            rows.append((path, index, name, None, "damaged member"))
                        if size > most_bytes:
                            yield frame(rows)
                            rows, size = [], 0
                if rows:
                    yield frame(rows)

    return archives.select("path", "content").mapInPandas(_unzip_batches, MEMBER_SCHEMA)


def text_members(unpacked: DataFrame) -> DataFrame:
    """Decoded members: ``path, member_index, member, text`` (corpus order is path, member_index)."""
    return unpacked.where(F.col("error").isNull()).select("path", "member_index", "member", "text")


def quarantined_members(unpacked: DataFrame) -> DataFrame:
    """Members (or whole archives) that could not be decoded, with the reason."""
    return unpacked.where(F.col("error").isNotNull()).select(
        "path", "member_index", "member", F.col("error").alias("reason")
    )
