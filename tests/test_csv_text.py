"""CSV upload parsing, checked against a sequential reference parser."""

from __future__ import annotations

import csv
import io
import random

import pytest

from ticketflow.schema import HEADER_TO_COLUMN, NULL_TOKENS, RAW_SALE_COLUMNS
from ticketflow.sources.csv_text import parse_upload_lines

# Made-up file content for the test: a byte-order mark, carriage returns, reordered
# columns, a quoted line break, doubled quotes, null tokens, a blank line and a record
# with too few fields.
FILE_A = [
    "\ufeffTransaction ID,Price,Departure Station,Reason for Delay,Railcard\r",
    "a1,12.50,York,NA,None\r",
    'a2,"1,204.00","Port Ellis, Quay","Driver note:\r',
    'held at ""red"" signal",16-25 Railcard\r',
    "\r",
    "a3,7,York\r",
    "a4,,Leeds,,N/A\r",
]
FILE_B = [
    "Price,Transaction ID,Journey Status",
    '"5",b1," ON TIME "',
    'x,"b2',
    "still open",
    'closed",On Time',
]


def reference_parse(files: dict[int, list[str]]) -> list[tuple]:
    out = []
    for uid, lines in files.items():
        records, cur, inside = [], None, False
        for n, line in enumerate(lines, start=1):
            text = line[1:] if line.startswith("\ufeff") else line
            text = text[:-1] if text.endswith("\r") else text
            if inside:
                cur[1] += "\n" + text
            else:
                cur = [n, text]
                records.append(cur)
            if text.count('"') % 2:
                inside = not inside
        header = None
        for n, text in records:
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if n == 1:
                header = [HEADER_TO_COLUMN.get(h, h) for h in fields]
                continue
            if len(fields) != len(header):
                continue
            vals = {h: (None if f == "" or f in NULL_TOKENS else f) for h, f in reversed(list(zip(header, fields)))}
            out.append(tuple(uid if c == "upload_id" else n if c == "line_no" else vals.get(c) for c in RAW_SALE_COLUMNS))
    return sorted(out, key=repr)


def lines_frame(spark, files):
    rows = [(uid, n, line) for uid, lines in files.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "upload_id bigint, line_no bigint, line string")


@pytest.mark.parametrize("block_lines", [2, 3, 4096])
def test_matches_sequential_parser(spark, block_lines):
    files = {1: FILE_A, 2: FILE_B}
    records, rejects = parse_upload_lines(lines_frame(spark, files), block_lines=block_lines)
    got = sorted((tuple(r) for r in records.collect()), key=repr)
    assert got == reference_parse(files)
    assert [(r.upload_id, r.line_no) for r in rejects.collect()] == [(1, 6)]


def test_field_values(spark):
    records, _ = parse_upload_lines(lines_frame(spark, {1: FILE_A}))
    by_id = {r.transaction_id: r for r in records.collect()}
    assert by_id["a2"].price == "1,204.00"
    assert by_id["a2"].departure_station == "Port Ellis, Quay"
    assert by_id["a2"].reason_for_delay == 'Driver note:\nheld at "red" signal'
    assert by_id["a2"].line_no == 3
    assert by_id["a1"].reason_for_delay is None and by_id["a1"].railcard is None
    assert by_id["a4"].price is None and by_id["a4"].payment_method is None
    assert "a3" not in by_id


def test_matches_sequential_parser_on_stored_lines(spark, sf01):
    import pandas as pd

    pdf = pd.read_parquet(f"{sf01}/upload_lines.parquet").sort_values(["upload_id", "line_no"])
    files = {int(u): list(g.line) for u, g in pdf.groupby("upload_id")}
    lines = spark.read.parquet(f"{sf01}/upload_lines.parquet")
    records, _ = parse_upload_lines(lines, block_lines=64)
    got = sorted((tuple(r) for r in records.collect()), key=repr)
    assert got == reference_parse(files)


@pytest.mark.parametrize("block_lines", [2, 5])
def test_random_files_match_sequential_parser(spark, block_lines):
    # Random files, made up for the test: quoted fields with line breaks, commas and
    # quotes, blank lines, short records and per-file column orders.
    rng = random.Random(block_lines)
    names = ["Transaction ID", "Price", "Departure Station", "Reason for Delay", "Refund Request"]
    alphabet = ["a", "b", " ", ",", '"', "\n", "7", "."]
    files = {}
    for uid in range(1, 6):
        header = rng.sample(names, k=rng.randint(2, len(names)))
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(header)
        for i in range(rng.randint(5, 40)):
            width = len(header) if rng.random() > 0.1 else max(1, len(header) - 1)
            writer.writerow([f"t{uid}-{i}"] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(width - 1)])
            if rng.random() < 0.05:
                out.write("\n")
        files[uid] = out.getvalue().rstrip("\n").split("\n")
    records, _ = parse_upload_lines(lines_frame(spark, files), block_lines=block_lines)
    got = sorted((tuple(r) for r in records.collect()), key=repr)
    assert got == reference_parse(files)
