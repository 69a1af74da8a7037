"""Landed CSV files read back with the declared schema, unioned by column name."""

import gzip
import os
import tempfile

import pytest

from squall.sources.landed import DETAIL_SCHEMA, csv_union_scan, read_landed_csvs

_HEADER_A = "EVENT_ID,EPISODE_ID,STATE,EVENT_TYPE,DAMAGE_PROPERTY,EVENT_NARRATIVE,MAGNITUDE"
_HEADER_B = "episode_id,EVENT_ID,EVENT_TYPE,STATE,MAGNITUDE,DAMAGE_PROPERTY,EXTRA_COL"


def _write(folder, name, lines, compress=True):
    path = os.path.join(folder, name)
    data = ("\n".join(lines) + "\n").encode()
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


def test_union_by_name_with_types_and_quoted_lines(spark):
    folder = tempfile.mkdtemp(prefix="landed-csv-")
    # Made-up archive rows; one narrative spans two lines inside quotes.
    a = _write(folder, "details_d2001_c20020101.csv.gz", [
        _HEADER_A, '1,10,KANSAS,Hail,1.5K,"big hail,\nsecond line",1.75', "2,10,KANSAS,Tornado,,plain,not-a-number"])
    b = _write(folder, "details_d2002_c20030101.csv", [_HEADER_B, "11,3,Flood,IOWA,,2M,x"], compress=False)
    got = read_landed_csvs(spark, [a, b])
    assert [f.name for f in got.schema.fields] == [f.name for f in DETAIL_SCHEMA.fields]
    rows = {r["EVENT_ID"]: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["EVENT_NARRATIVE"] == "big hail,\nsecond line"
    assert rows[1]["MAGNITUDE"] == pytest.approx(1.75)
    assert rows[2]["MAGNITUDE"] is None and rows[2]["DAMAGE_PROPERTY"] is None
    assert rows[3]["EPISODE_ID"] == 11 and rows[3]["STATE"] == "IOWA" and rows[3]["DAMAGE_PROPERTY"] == "2M"
    assert rows[3]["source_file"] == "details_d2002_c20030101.csv"
    assert rows[3]["EVENT_NARRATIVE"] is None and rows[3]["landed_at"] is None


def test_no_readable_file_fails(spark):
    with pytest.raises(FileNotFoundError):
        read_landed_csvs(spark, [os.path.join(tempfile.mkdtemp(prefix="landed-csv-"), "missing.csv")])


def test_broken_files_add_no_rows_and_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="landed-csv-")
    # Made-up archive rows; the broken files are cut off on purpose.
    lines = [_HEADER_A] + [f'{i},10,KANSAS,Hail,," b, ""c""\nd \\",NaN' for i in range(2000)]
    whole = _write(folder, "whole.csv.gz", lines + lines[1:2])
    _write(folder, "other.csv", [_HEADER_B, "11,5000,Flood, IOWA ,2.5,2M,x"], compress=False)
    with open(whole, "rb") as f:
        content = f.read()
    with open(os.path.join(folder, "cut.csv.gz"), "wb") as f:
        f.write(content[:len(content) // 2])
    _write(folder, "open_quote.csv", [_HEADER_A, '1,10,KANSAS,Hail,,"never closed'], compress=False)
    rows, skipped = csv_union_scan(spark, folder)
    assert {r["file_name"] for r in skipped.collect()} == {"cut.csv.gz", "open_quote.csv"}
    found = rows.collect()
    assert len(found) == 2002 and {r["source_file"] for r in found} == {"whole.csv.gz", "other.csv"}
    first = next(r for r in found if r["EVENT_ID"] == 7)
    assert first["EVENT_NARRATIVE"] == ' b, "c"\nd \\' and first["MAGNITUDE"] is None and first["DAMAGE_PROPERTY"] is None
    other = next(r for r in found if r["EVENT_ID"] == 5000)
    assert (other["STATE"], other["MAGNITUDE"], other["EVENT_NARRATIVE"]) == (" IOWA ", 2.5, None)
    with pytest.raises(FileNotFoundError):
        csv_union_scan(spark, tempfile.mkdtemp(prefix="landed-csv-"))
