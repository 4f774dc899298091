"""Randomised properties, each checked on many generated examples in one Spark job."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from ticketflow.functions.expressions import rounded_percent
from ticketflow.functions.parsing import is_valid_time, parse_departure, parse_price_or_zero
from ticketflow.sources.csv_text import split_fields


def test_rounded_percent_matches_numpy(spark):
    rng = random.Random(7)
    pairs = [(k, n) for n in range(1, 400) for k in {0, n, rng.randint(0, n), rng.randint(0, n)}]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r[0] for r in df.select(rounded_percent("k", "n")).collect()]
    expected = [float(np.round(k / n * 100, 2)) for k, n in pairs]
    assert got == expected


def test_csv_fields_round_trip(spark):
    # Random field values, made up for the test, with the characters CSV must quote.
    rng = random.Random(11)
    alphabet = ['a', 'B', ' ', ',', '"', '\n', 'é', '1', '.', '-']
    records = []
    for _ in range(500):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(1, 6))]
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        records.append((out.getvalue(), fields))
    df = spark.createDataFrame([(text,) for text, _ in records], "text string")
    got = [list(r[0]) for r in df.select(split_fields(F.col("text"))).collect()]
    assert got == [fields for _, fields in records]


def _python_departure(date_text, time_text):
    """The departure rule in plain Python: yyyy-MM-dd, a space, H:mm or H:mm:ss."""
    if date_text is None or time_text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", f"{date_text} {time_text}")
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) if g else 0 for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _python_price(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal("0.0000")
    value = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 14 else Decimal("0.0000")


def test_parsers_match_plain_python_rules(spark):
    # Random texts, made up for the test, near the accepted shapes and just outside them.
    rng = random.Random(5)
    days = ["2024-01-01", "2024-02-29", "2023-02-29", "2024-13-01", "2024-1-05", " 2024-01-01", "2024-04-31", None, "bad"]
    hours = ["0", "6", "06", "23", "24", "7 ", "noon", "19", ""]
    mins = ["00", "5", "59", "60", "30"]
    secs = [None, "00", "59", "60", "5"]
    prices = ["12.50", "12.5", "-3", "0", "free", "£12.50", "1,204.00", "NaN", "12.5.0", ".5", "5.", "12.34565",
              " 7", "7\n", "999999999999999.0", None, "00012"]
    rows = []
    for _ in range(3000):
        t = f"{rng.choice(hours)}:{rng.choice(mins)}" + (f":{s}" if (s := rng.choice(secs)) is not None else "")
        rows.append((rng.choice(days), t if rng.random() > 0.05 else None, rng.choice(prices)))
    df = spark.createDataFrame(rows, "d string, t string, p string")
    got = df.select(
        parse_departure("d", "t").alias("ts"), is_valid_time("t").alias("ok"), parse_price_or_zero("p").alias("price")
    ).collect()
    for (d, t, p), r in zip(rows, got):
        assert r.ts == _python_departure(d, t), (d, t)
        assert r.ok == (t is not None and _python_departure("2000-01-01", t) is not None), t
        assert r.price == _python_price(p), p
