"""Article id repair, and ids packed for shuffles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_ID_WIDTH = 10


def repair_article_id(article_id: Column, width: int = ARTICLE_ID_WIDTH) -> Column:
    """Left-pad ids that lost leading zeros; longer or full-width ids stay; null stays null."""
    return F.when(F.length(article_id) < width, F.lpad(article_id, width, "0")).otherwise(article_id)


def is_article_id(article_id: Column, width: int = ARTICLE_ID_WIDTH) -> Column:
    """True when the id is exactly ``width`` ASCII digits."""
    return F.coalesce(article_id.rlike(f"^[0-9]{{{width}}}$"), F.lit(False))


def pack_id(column: Column) -> Column:
    """An id in as few bytes as it needs while rows are shuffled: lower-case hexadecimal text takes half its length, other
    text stays as it is. Equal ids give equal bytes and different ids different ones; :func:`unpack_id` gives the text back."""
    digits = F.unhex(column)
    hexadecimal = F.lower(F.hex(digits)) == column
    return F.when(hexadecimal, F.concat(F.lit(b"\x01"), digits)).otherwise(F.concat(F.lit(b"\x00"), column.cast("binary")))


def unpack_id(packed: Column) -> Column:
    """The id that :func:`pack_id` packed."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
