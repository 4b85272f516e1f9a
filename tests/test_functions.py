"""Column functions against plain Python statements of the same rules."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.functions import currency as cur
from martlet.functions.customers import age_band, age_value, offer_eligible
from martlet.functions.ids import is_article_id, pack_id, repair_article_id, unpack_id
from martlet.functions.text import normalize_text


def _py_normalize(text: str) -> str:
    return re.sub(r"[^a-z ']", "", re.sub(r"\s+", " ", text).lower())


ALPHABET = st.sampled_from(
    list("aZ '-9é\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0    ​    　﻿İK")
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_normalize_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == [_py_normalize(t) for t in texts]


def _py_rate(text, currency):
    if text is None:
        return None
    try:
        pairs = json.loads(text.upper().replace("'", '"'), object_pairs_hook=list)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    rates = dict(pairs)
    return float(rates.get(currency, 1))


# Invented rate texts: quote styles, key cases, a repeated key, an empty dict and broken text.
RATE_TEXTS = [
    "{'eur': 0.89, 'pln': 3.95, 'byn': 2.55}",
    '{"USD": 1.12, "PLN": 4.4}',
    "{'usd': 1.12, 'USD': 1.10, 'pln': 4.4}",
    "{'EUR': 0.91, 'eur': 0.95}",
    "{'Eur':0.5 ,  'Byn' : 2}",
    "{}",
    "n/a",
    "{'eur': 0.9",
    None,
]


def test_rate_lookup_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in RATE_TEXTS], "t string")
    for currency in cur.MART_CURRENCIES:
        got = [r[0] for r in df.select(cur.rate_for(cur.rate_map(F.col("t")), currency)).collect()]
        assert got == [_py_rate(t, currency) for t in RATE_TEXTS], currency
        direct = [r[0] for r in df.select(cur.rate_in_text(F.col("t"), currency)).collect()]
        assert direct == got, currency


def test_rate_named_with_null_value_gives_null(spark):
    # Invented rate texts whose target currency carries null, once and repeated.
    df = spark.createDataFrame([('{"EUR": null, "PLN": 4}',), ("{'eur': 1, 'EUR': null}",)], "t string")
    assert [r[0] for r in df.select(cur.rate_in_text(F.col("t"), "EUR")).collect()] == [None, None]


def test_rate_map_keeps_last_duplicate(spark):
    df = spark.createDataFrame([("{'usd': 1.12, 'USD': 1.10, 'pln': 4.4}",)], "t string")
    assert df.select(cur.rate_map(F.col("t"))).first()[0] == {"USD": 1.10, "PLN": 4.4}


def test_converted_price_is_double_product_then_decimal(spark):
    df = spark.createDataFrame([(98.53, "{'eur': 0.2252}"), (None, "{}"), (3.0, None)], "p double, t string")
    got = [r[0] for r in df.select(cur.converted_price(F.col("p"), F.col("t"), "EUR")).collect()]
    from decimal import Decimal

    assert got == [Decimal(repr(98.53 * 0.2252)), None, None]


def test_normalize_currency():
    assert cur.normalize_currency("eur") == "EUR"
    assert cur.normalize_currency(" pln ") == "PLN"
    assert cur.normalize_currency("GBP") == "USD"
    assert cur.normalize_currency(None) == "USD"


def test_article_ids(spark):
    ids = ["110047081", "0110047081", "00110032071", None, "12"]
    df = spark.createDataFrame([(i,) for i in ids], "a string")
    fixed = [r[0] for r in df.select(repair_article_id(F.col("a"))).collect()]
    assert fixed == ["0110047081", "0110047081", "00110032071", None, "0000000012"]
    valid = [r[0] for r in df.select(is_article_id(F.col("a"))).collect()]
    assert valid == [False, True, False, False, False]


def test_age_and_offer(spark):
    ages = ["22", "22.0", " 22 ", "", "unknown", None, "23", "59", "60", "59.5"]
    df = spark.createDataFrame([(a,) for a in ages], "a string")
    rows = df.select(age_value(F.col("a")).alias("v")).select("v", age_band(F.col("v"))).collect()
    assert [r[0] for r in rows] == [22.0, 22.0, 22.0, None, None, None, 23.0, 59.0, 60.0, 59.5]
    assert [r[1] for r in rows] == ["S", "S", "S", "A", "A", "A", "A", "A", "R", "R"]
    flags = spark.createDataFrame(
        [("ACTIVE", "Regularly"), ("active", "Regularly"), ("ACTIVE", "regularly "), (None, "Regularly"), ("ACTIVE", None)],
        "s string, f string",
    ).select(offer_eligible(F.col("s"), F.col("f"))).collect()
    assert [r[0] for r in flags] == [True, False, False, False, False]


def test_packed_ids_give_their_text_back(spark):
    hexadecimal = ["6eca4ed331e64d15", "00", ""]
    other = ["ABCD", "abc", "0abc0", "x1", "é", "\x00", "\x01ab", " ab"]
    df = spark.createDataFrame([(i,) for i in [*hexadecimal, *other, None]], "id string").withColumn("packed", pack_id(F.col("id")))
    rows = df.select("id", "packed", unpack_id(F.col("packed")).alias("again")).collect()
    assert all(r["again"] == r["id"] for r in rows)
    assert len({r["packed"] and bytes(r["packed"]) for r in rows}) == len(rows)
    assert len(rows[0]["packed"]) == 1 + len(hexadecimal[0]) // 2
