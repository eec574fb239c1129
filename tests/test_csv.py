"""Delivery CSV parsing: made-up edge cases, and a brute-force comparison with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile

import pytest

from spotline.schemas import FEED_COLUMNS
from spotline.sources import csv_feed

INT_COLS = {"dma_code", "edi_order_number", "impressions"}
INT_RE = re.compile(r"^[+-]?[0-9]+\Z")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


HEADER = ",".join(FEED_COLUMNS)


def test_quotes_newlines_padding_and_binding(spark):
    # Made-up delivery files exercising the parser.
    files = {
        "preprocessing/a.csv": [
            HEADER,
            '"Acme, Inc.",Metro,501,7,2023-01-02,Prime,Monday,ESPN,IO-1,10,5',
            '"Say ""hi""",Metro,501,7,2023-01-02,Prime,Monday,ESPN,IO-1,11,6',
            '"two',
            'lines",Metro,501,7,2023-01-02,Prime,Monday,ESPN,IO-1,12,7',
            '"",,501,7,2023-01-02,Prime,Monday,ESPN,IO-1,13',          # short: impressions NULL
            'X,Metro,501,7,2023-01-02,Prime,Monday,ESPN,IO-1,14,8,extra',  # long: cut
            'Y,Metro,501,7,2023-02-30,Prime,Monday,ESPN,IO-1,15,9',      # bad date: skipped
            'Z,Metro,007,7,2023-01-02,Prime,Monday,ESPN,IO-1,16,1,234',  # "007" is a valid integer
            '',
        ],
        "preprocessing/sub/b.csv": [
            "IMPRESSIONS, Date ,advertiser,campaign_name",
            "12,2023-01-03,B,camp",
            "abc,2023-01-03,C,camp",
        ],
        "preprocessing/notes.txt": ["not a csv"],
        "other/c.csv": [HEADER, "Q,M,1,1,2023-01-01,P,Sunday,N,I,1,1"],
    }
    lines = _lines_df(spark, files)
    t = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    got = {r["edi_order_number"] or r["advertiser"]: r for r in csv_feed.stage_tolerant(lines, t).collect()}
    assert set(got) == {10, 11, 12, 13, 14, 16, "B"}
    assert got[10]["advertiser"] == "Acme, Inc."
    assert got[11]["advertiser"] == 'Say "hi"'
    assert got[12]["advertiser"] == "two\nlines"
    assert got[13]["advertiser"] == "" and got[13]["dma"] is None and got[13]["impressions"] is None
    assert got[14]["impressions"] == 8
    assert got[16]["dma_code"] == 7 and got[16]["impressions"] == 1
    assert got["B"]["impressions"] == 12 and got["B"]["date"] == dt.date(2023, 1, 3) and got["B"]["dma"] is None
    assert got["B"]["file_name"] == "b.csv"
    bad = {(r["file_path"], r["line_no"]): (r["column"], r["value"], r["reason"])
           for r in csv_feed.quarantine(lines).collect()}
    assert bad == {("preprocessing/a.csv", 8): ("date", "2023-02-30", "bad_date"),
                   ("preprocessing/sub/b.csv", 3): ("impressions", "abc", "bad_integer")}
    report = {r["file_path"]: tuple(r)[1:] for r in csv_feed.load_report(lines).collect()}
    assert report == {"preprocessing/a.csv": (7, 6, 1, 1, 2), "preprocessing/sub/b.csv": (2, 1, 1, 0, 0)}


def test_strict_load_fails_on_any_bad_row(spark):
    ok = [HEADER, "A,M,1,7,2023-01-02,P,Monday,N,I,1,5", "A,M,1,7,2023-01-02,P,Monday,N,I,1,5", ""]
    lines = _lines_df(spark, {"p/ok.csv": ok, "p/bad.csv": ok[:2] + ["A,M,1,7,2023-01-02,P,Monday,N,I,1"],
                              "p/nl.csv": [HEADER, '"A', 'B",M,1,7,2023-01-02,P,Monday,N,I,1,5'],
                              "p/head.csv": [HEADER]})
    assert csv_feed.stage_strict(lines, "p/ok.csv").count() == 2
    assert csv_feed.stage_strict(lines, "p/head.csv").count() == 0
    for p in ("p/bad.csv", "p/nl.csv"):
        with pytest.raises(csv_feed.StrictLoadError):
            csv_feed.stage_strict(lines, p)


def _brute_force(files: dict[str, list[str]], prefix="preprocessing/"):
    kept, bad = [], []
    for path, lines in sorted(files.items()):
        if not (path.startswith(prefix) and re.fullmatch(r".*\.csv", path)):
            continue
        text = "\n".join(lines)
        reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
        header, prev = None, 0
        for rec in reader:
            first_line, prev = prev + 1, reader.line_num
            if header is None:
                header = [(h or "").strip().lower() for h in rec]
                continue
            if not rec:
                continue
            vals = {}
            for c in FEED_COLUMNS:
                i = header.index(c) if c in header else None
                vals[c] = rec[i] if i is not None and i < len(rec) else None
            out, first_bad = {}, None
            for c in FEED_COLUMNS:
                v = vals[c]
                if c in INT_COLS or c == "date":
                    if v in (None, ""):
                        out[c] = None
                    elif c in INT_COLS and INT_RE.match(v) and -2**63 <= int(v) < 2**63:
                        out[c] = int(v)
                    elif c == "date" and DATE_RE.match(v) and _valid_date(v):
                        out[c] = dt.date.fromisoformat(v)
                    else:
                        out[c] = None
                        first_bad = first_bad or (c, v)
                else:
                    out[c] = v
            if first_bad:
                bad.append((path, first_line, first_bad[0], first_bad[1],
                            "bad_date" if first_bad[0] == "date" else "bad_integer"))
            else:
                kept.append(tuple(out[c] for c in FEED_COLUMNS) + (path.rsplit("/", 1)[-1],))
    return kept, bad


def _valid_date(v: str) -> bool:
    try:
        dt.datetime.strptime(v, "%Y-%m-%d")
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tolerant_load_matches_python_csv(spark, which, request):
    tables_dir = request.getfixturevalue(f"{which}_dir")
    table = spark.read.parquet(os.path.join(tables_dir, "delivery_lines.parquet"))
    files: dict[str, list[str]] = {}
    for r in sorted(table.dropDuplicates(["file_path", "line_no"]).collect(), key=lambda r: (r[0], r[1])):
        files.setdefault(r["file_path"], []).append(r["line"])
    # Land the files as a drop folder and read them back the way the load does.
    drop = tempfile.mkdtemp(prefix="drop-")
    for path, lines in files.items():
        dest = os.path.join(drop, path)
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        with open(dest, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    lines_df = csv_feed.landed_lines(spark, drop)
    kept, bad = _brute_force(files)
    t = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    got = [tuple(r)[:-1] for r in csv_feed.stage_tolerant(lines_df, t).collect()]
    assert sorted(got, key=repr) == sorted(kept, key=repr)
    got_bad = [tuple(r) for r in csv_feed.quarantine(lines_df).collect()]
    assert sorted(got_bad, key=repr) == sorted(bad, key=repr)
    listed = {r["file_path"]: r["line_count"] for r in csv_feed.delivery_files(lines_df).collect()}
    assert listed == {p: len(v) for p, v in files.items()
                      if p.startswith("preprocessing/") and p.endswith(".csv")}


def test_one_file_read_by_many_tasks(spark, tmp_path, monkeypatch):
    """A made-up file whose quoted line breaks cross the borders of blocks and reading tasks."""
    rows = [[f'A "{n}"\nLtd' * (n % 3) + "x" * (n % 7), "M", "1", "7", "2023-01-02", "P", "Monday", "N", "I", str(n), "5"]
            for n in range(400)]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\n")
    writer.writerows([FEED_COLUMNS, *rows])
    (tmp_path / "preprocessing").mkdir()
    (tmp_path / "preprocessing" / "big one+1.csv").write_text(out.getvalue(), newline="")
    (tmp_path / "preprocessing" / "open.csv").write_text("﻿" + out.getvalue()[:-1], newline="")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(csv_feed, "BLOCK_LINES", 7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        files = spark.read.option("recursiveFileLookup", True).text(str(tmp_path))
        assert files.rdd.getNumPartitions() > 10
        lines = csv_feed.landed_lines(spark, str(tmp_path)).persist()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    text = out.getvalue().split("\n")
    for name, want in (("big one+1.csv", text), ("open.csv", text[:-1])):
        got = lines.where(f"file_path = 'preprocessing/{name}'").orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in got] == list(enumerate(want, 1))
    t = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    staged = csv_feed.stage_tolerant(lines, t).where("file_name = 'big one+1.csv'").orderBy("edi_order_number").collect()
    assert [r.advertiser for r in staged] == [r[0] or None for r in rows]
    lines.unpersist()


def test_header_groups_take_names_as_they_stand(spark):
    lines = _lines_df(spark, {"preprocessing/a.csv": [" Advertiser,DATE"], "preprocessing/b.csv": ["advertiser, date "],
                              "preprocessing/c.csv": ['"date",other']})
    got = {tuple(r["columns"]): (r["n_files"], len(r["missing"]), r["extra"]) for r in csv_feed.header_groups(lines).collect()}
    assert got == {("advertiser", "date"): (2, 9, []), ('"date"', "other"): (1, 11, ['"date"', "other"])}
