import datetime
import glob
import os

from tamis import schema as S

COLUMNS = ["a", "b", "c"]


def to_lines(records, header="A;B;C", bom=True, crlf=False):
    """Write records in the semicolon export format as physical lines (quoting where needed)."""
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in ';"\n'):
            return '"' + v.replace('"', '""') + '"'
        return v
    text = ("﻿" if bom else "") + header + "\n" + "".join(";".join(field(v) for v in r) + "\n" for r in records)
    lines = text.split("\n")[:-1]
    return [(i + 1, ln + ("\r" if crlf else "")) for i, ln in enumerate(lines)]


def lines_frame(spark, files):
    rows = [(name, no, line) for name, lines in files.items() for no, line in lines]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def cleaned_like(spark):
    d = datetime.date
    rows = [(d(2020, 1, 1), 'a, "quoted"', 1.5e-7, 2020, 1), (d(2020, 2, 1), None, None, 2020, 2),
            (d(2021, 2, 1), "", 3.0, 2021, 2), (d(2021, 2, 1), "line\nbreak", -0.1, 2021, 2)]
    return spark.createDataFrame(rows, "date date, service string, arr_all double, year int, month int")


def test_export_schema_order():
    assert len(S.RAW_COLUMNS) == 26 and len(S.KEPT_COLUMNS) == 23 and len(S.CLEANED_COLUMNS) == 29
    assert len(S.NUMERIC_COLUMNS) == 19 and len(S.EXPORT_HEADERS) == 26


def test_read_export_csv_files(spark, scratch):
    from tamis.sources.export import read_export_csv

    # Made-up export rows; one comment holds a separator, quotes and a line break.
    fields = [f"v{i}" for i in range(26)]
    fields[7] = 'late; "very"\nlate'
    fields[3] = "NA"
    header = ";".join(S.EXPORT_HEADERS)

    def quote(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ';"\n') else v

    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ";".join(quote(v) for v in fields) + "\n" + ";".join(["x"] * 26) + "\n")
    df = read_export_csv(spark, path)
    assert df.columns == S.RAW_COLUMNS
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert rows[0].cancel_comments == 'late; "very"\nlate' and rows[0].arr_station is None
    assert rows[1].date == "x"
