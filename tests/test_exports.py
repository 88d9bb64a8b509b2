"""Export-file parsing against an independent line-by-line parser built on ``csv``."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from landed import tables_dir
from tripwise.sources.exports import classify_lines, ingest_export_lines, quarantine_export_lines

NULLS = {"", "NA", "NULL", "null", "N/A"}


def brute_force(lines: list[tuple[str, int, str]]):
    """(kind per line, fields of ingested lines) computed in plain Python."""
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    kinds, fields = {}, {}
    for f, rows in files.items():
        rows.sort()
        header = rows[0][1].removesuffix("\r").removeprefix("\ufeff")
        sep = ";" if ";" in header else ","
        names = header.split(";") if sep == ";" else next(csv.reader([header]))
        for n, line in rows:
            text = line.removesuffix("\r")
            if n == 1:
                kinds[(f, n)] = "header"
            elif text.strip() == "" or text == header:
                kinds[(f, n)] = "skipped"
            else:
                if sep == ";":
                    values = text.split(";")
                else:
                    if text.count('"') % 2 == 1:
                        kinds[(f, n)] = "unclosed_quote"
                        continue
                    values = next(csv.reader([text], strict=True))
                if len(values) != len(names):
                    kinds[(f, n)] = "field_count"
                else:
                    kinds[(f, n)] = "ingested"
                    row = dict(zip(names, values))
                    fields[(f, n)] = tuple(
                        None if row.get(c) in NULLS or row.get(c) is None else row[c]
                        for c in ("localizer_id", "fk_contact", "gmv_success")
                    )
    return kinds, fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, scale):
    path = os.path.join(tables_dir(scale), "export_lines.parquet")
    table = pq.read_table(path).to_pylist()
    kinds, fields = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in table])
    lines = spark.read.parquet(path)
    got_kinds = {(r["file_name"], r["line_no"]): r["kind"] for r in classify_lines(lines).select("file_name", "line_no", "kind").collect()}
    assert got_kinds == kinds
    ingested = ingest_export_lines(lines).select("file_name", "line_no", "localizer_id", "fk_contact", "gmv_success")
    got = {(r[0], r[1]): (r[2], r[3], None if r[4] is None else r[4]) for r in ingested.collect()}
    assert set(got) == set(fields)
    assert Counter(kinds.values())["ingested"] == len(got)
    for key, (loc, contact, _) in got.items():
        assert (loc, contact) == fields[key][:2]


def test_handmade_lines(spark):
    # Made-up export lines covering a byte-order mark, CRLF endings, quoting,
    # reordered and extra columns, null tokens and broken lines.
    lines = [
        ("a.csv", 1, "\ufefffk_contact;localizer_id;gmv_success;date_purchase;time_purchase;place_origin_departure;"
                     "place_destination_departure;total_tickets_quantity_success;channel\r"),
        ("a.csv", 2, "c1;L1;12.50;1/2/2024;8:05:00;A;B;2;web\r"),
        ("a.csv", 3, " \t \r"),
        ("a.csv", 4, "fk_contact;localizer_id;gmv_success;date_purchase;time_purchase;place_origin_departure;"
                     "place_destination_departure;total_tickets_quantity_success;channel\r"),
        ("a.csv", 5, "NA;L2;12,50;31/02/2024;25:00:00;A;;x;app\r"),
        ("a.csv", 6, "c3;L3;1;1/1/2024\r"),
        ("b.csv", 1, "localizer_id,fk_contact,date_purchase,time_purchase,place_origin_departure,"
                     "place_destination_departure,gmv_success,total_tickets_quantity_success"),
        ("b.csv", 2, 'L4,c4,03/03/2023,10:00:00,"Santa Ana, Terminal ""Sul""",B,"99.90",1'),
        ("b.csv", 3, 'L5,c5,03/03/2023,10:00:00,"Cut off,B'),
        ("b.csv", 4, "L6,c6,03/03/2023,10:00:00,A,B,10,1,extra"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r["line_no"] if r["file_name"] == "a.csv" else 100 + r["line_no"]: r for r in ingest_export_lines(df).collect()}
    assert sorted(got) == [2, 5, 102]
    assert got[2]["fk_contact"] == "c1" and str(got[2]["gmv_success"]) == "12.50" and got[2]["tickets"] == 2
    assert str(got[2]["purchase_datetime"]) == "2024-02-01 08:05:00" and got[2]["route"] == "A - B"
    assert got[5]["fk_contact"] is None and got[5]["gmv_success"] is None and got[5]["purchase_date"] is None
    assert got[5]["route"] is None and got[5]["tickets"] is None
    assert got[102]["route"] == 'Santa Ana, Terminal "Sul" - B' and str(got[102]["gmv_success"]) == "99.90"
    bad = {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in quarantine_export_lines(df).collect()}
    assert bad == {
        ("a.csv", 6): ("field_count", "c3;L3;1;1/1/2024\r"),
        ("b.csv", 3): ("unclosed_quote", 'L5,c5,03/03/2023,10:00:00,"Cut off,B'),
        ("b.csv", 4): ("field_count", "L6,c6,03/03/2023,10:00:00,A,B,10,1,extra"),
    }


def test_long_and_stray_quotes(spark):
    """Made-up lines with very long fields, quotes within words and repeated carriage returns."""
    long_text = "x" * 1_000_000
    lines = [
        ("a,b,c", "header"), (f'"{long_text}",2,3', "ingested"), (f'"{long_text},2,3', "unclosed_quote"),
        ('"' + '""' * 100_000 + '",2,3', "ingested"), ("," * 100_000 + '"', "unclosed_quote"),
        ('5" pipe,c,"abc', "unclosed_quote"), ('5" pipe,c,d', "ingested"), ('"a"b,c,d', "field_count"),
        ("1,2,3\r", "ingested"), ("a,b,c\r\r", "ingested"), ("a,b,c\r", "skipped"),
    ]
    rows = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(lines)], "file_name string, line_no bigint, line string")
    found = {r.line_no: r.kind for r in classify_lines(rows).select("line_no", "kind").collect()}
    assert [found[i + 1] for i in range(len(lines))] == [kind for _, kind in lines]
