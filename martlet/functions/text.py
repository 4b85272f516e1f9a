"""Text normalisation used by the word and bigram counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (the file separators 0x1c-0x1f included):
# tab..carriage return, 0x1c-0x1f, space, next line, no-break space, ogham space mark,
# en quad..hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# What survives normalisation: lower-case ASCII letters, the space and the apostrophe.
NON_WORD_CHARS = "[^a-z ']"


def collapse_whitespace_lower(text: Column) -> Column:
    """Each whitespace run becomes one space, then lower-case; nothing is trimmed.

    Every whitespace character is first mapped to a plain space (a per-character table lookup),
    then runs of spaces are collapsed, which is the same as collapsing runs of mixed whitespace.
    """
    spaced = F.translate(text, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.lower(F.regexp_replace(spaced, " {2,}", " "))


def strip_non_letters(text: Column) -> Column:
    """Delete every character other than a-z, space and apostrophe (``well-known`` -> ``wellknown``)."""
    return F.regexp_replace(text, NON_WORD_CHARS, "")


def normalize_text(text: Column) -> Column:
    """The text as the counts see it."""
    return strip_non_letters(collapse_whitespace_lower(text))


def split_tokens(normalized: Column) -> Column:
    """Pieces between single spaces, empty pieces kept (an empty text gives one empty token)."""
    return F.split(normalized, " ", -1)


def pair_text(left: Column, right: Column) -> Column:
    """Bigram text: the two tokens joined by one space."""
    return F.concat(left, F.lit(" "), right)


def adjacent_pairs(tokens: Column) -> Column:
    """Array of ``(a, b)`` structs of adjacent tokens inside one array (empty below two tokens).

    Explode it and join the fields with :func:`pair_text`; ``arrays_zip`` keeps the pairing in
    generated code, where a per-pair lambda would be interpreted.
    """
    n = F.greatest(F.size(tokens), F.lit(1))
    return F.arrays_zip(F.slice(tokens, 1, n - 1).alias("a"), F.slice(tokens, 2, n - 1).alias("b"))


def pair_rows(pairs: Column) -> tuple[Column, Column]:
    """(explode expression, bigram text expression over its alias ``pair``)."""
    return F.explode(pairs).alias("pair"), pair_text(F.col("pair")["a"], F.col("pair")["b"])
