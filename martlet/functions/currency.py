"""Mart currencies and conversion of prices with the rate text carried on each purchase row."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currencies a mart can be reported in; anything else falls back to the first, USD.
MART_CURRENCIES = ("USD", "PLN", "BYN", "EUR")

AMOUNT_TYPE = "decimal(38,20)"

_log = logging.getLogger(__name__)


def normalize_currency(code: str | None) -> str:
    """Upper-case a requested currency; unknown or missing codes become USD (with a warning)."""
    upper = (code or "").strip().upper()
    if upper in MART_CURRENCIES:
        return upper
    _log.warning("unknown mart currency %r, reporting in USD", code)
    return MART_CURRENCIES[0]


def normalized_rate_text(text: Column) -> Column:
    """Rate text upper-cased with single quotes turned into double quotes, so it reads as JSON."""
    return F.translate(F.upper(text), "'", '"')


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rate_map(text: Column) -> Column:
    """The rate text as ``map<string,double>``; null when it does not read as a JSON object of numbers.

    A currency named twice keeps its last value (Spark's JSON reader keeps every entry, so the
    earlier duplicates are filtered out before the map is rebuilt).
    """

    def last_values(raw: Column) -> Column:
        entries = F.map_entries(raw)
        last_only = F.filter(
            entries,
            lambda e, i: ~F.exists(
                F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                lambda later: later["key"] == e["key"],
            ),
        )
        return F.when(_unique_keys(raw), raw).when(raw.isNotNull(), F.map_from_entries(last_only))

    return _once(_parsed(text), last_values)


def _parsed(text: Column) -> Column:
    # The JSON reader stops at the closing brace; text that goes on behind it does not read.
    whole = F.when(F.rlike(text, F.lit("\\}\\s*$")), normalized_rate_text(text))
    return F.from_json(whole, "map<string,double>")


def _unique_keys(raw: Column) -> Column:
    """No currency named twice: the common case, answered without per-entry lambdas."""
    keys = F.map_keys(raw)
    return F.size(keys) == F.size(F.array_distinct(keys))


def rate_for(rates: Column, currency: str) -> Column:
    """Rate of ``currency`` in a parsed rate map: 1.0 when absent, null when the map is null."""
    return F.when(rates.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_element_at(rates, F.lit(currency)), F.lit(1.0))
    )


def rate_in_text(text: Column, currency: str) -> Column:
    """Rate of ``currency`` read straight from the rate text (the last entry for a repeated key):
    1.0 when the key is absent, null when the text does not read. Equal to
    ``rate_for(rate_map(text), currency)`` without rebuilding the whole map."""

    def last_rate(raw: Column) -> Column:
        matches = F.filter(F.map_entries(raw), lambda e: e["key"] == F.lit(currency))
        return F.when(raw.isNotNull(), F.coalesce(F.get(matches, F.size(matches) - 1)["value"], F.when(F.size(matches) == 0, 1.0)))

    return _once(_parsed(text), last_rate)


def to_amount(value: Column) -> Column:
    """Exact decimal(38,20) of a double (null when it does not fit)."""
    return value.try_cast(AMOUNT_TYPE)


def converted_price(price: Column, rate_text: Column, currency: str) -> Column:
    """Price times the row's rate for ``currency`` in double precision, then decimal(38,20)."""
    return to_amount(price.cast("double") * rate_in_text(rate_text, currency))
