"""Code-set files and report extracts: parsing, naming and writing them back."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cohortscan.model import EXTRACT_FILES_SCHEMA, FILES_SCHEMA
from cohortscan.plans import extracts_out as X
from cohortscan.sources import codesets as C
from cohortscan.sources import extracts as E


def test_codeset_file_parsing(spark):
    files = spark.createDataFrame(
        [
            ("demo-Hb-set.txt", "AAA1.00\tFirst\r\nAAA2.11\r\n\r\nAAA3.\r\nLOCALCODE00\r\nAAA1.00\r\n"),
            ("demo-Hb-set-meta.json", "{}"),
            ("trigger-COPD-inhaler--review.txt", "X\n"),
        ],
        FILES_SCHEMA,
    )
    names = {r.file_name: r.codeset for r in C.codeset_names(files).collect()}
    assert names == {"demo-Hb-set.txt": "DemoHbSet", "trigger-COPD-inhaler--review.txt": "COPDInhalerReview"}
    table = {(r.codeset, r.code): r.label for r in C.codeset_table(files).collect()}
    assert {k[1] for k in table if k[0] == "DemoHbSet"} == {"AAA1.", "AAA1.00", "AAA2.11", "AAA3.", "LOCALCODE00"}
    assert table[("DemoHbSet", "AAA1.00")] == "First"
    assert table[("DemoHbSet", "AAA1.")] is None
    lines = C.codeset_lines(files).where("file_name = 'demo-Hb-set.txt'").collect()
    assert [(r.line_no, r.code) for r in lines] == [(1, "AAA1.00"), (2, "AAA2.11"), (4, "AAA3."), (5, "LOCALCODE00"), (6, "AAA1.00")]


# An invented archived extract: a name with a comma shifts its row, the last line is a stray fragment.
EXTRACT = (
    "Report date: 2020-05-01\r\n"
    "EHR,GPCode, PracticeName, PracticeListSize, Events, Patients\r\n"
    "SysA,G1,Alpha,1000,6,2\r\n"
    "SysB,G2,Beta, Co,500,3,1\r\n"
    "stray,line"
)


def test_extract_parsing(spark):
    files = spark.createDataFrame(
        [("archive/run-1/trigger-009-demo.txt", EXTRACT), ("archive/run-1/trigger-001-x.txt", "short")],
        EXTRACT_FILES_SCHEMA,
    )
    h = E.extract_headers(files).first()
    assert (h.rule, h.report_date, h.data_rows) == ("demo", dt.date(2020, 5, 1), 2)
    assert h.headers == ["EHR", "GPCode", "PracticeName", "PracticeListSize", "Events", "Patients"]
    cells = E.extract_cells(files).collect()
    assert len(cells) == 6 and {c.row_no for c in cells} == {3}
    problems = {(r.line_no, r.reason) for r in E.extract_row_check(files).collect()}
    assert problems == {(None, "short_file"), (4, "width_mismatch"), (5, "fragment")}


def test_extract_round_trip_keeps_every_cell(spark, tmp_path):
    # invented practice names with commas, quotes, accents and a long repeat
    report = spark.createDataFrame(
        [
            ("SysA", "G1", 'Alpha, "North" & Co', 1000, 6, 2),
            (None, "G2", "Bêta Médical", None, 3, 1),
            ("SysC", "G3", "Long " * 500, 7, 1, 1),
        ],
        "ehr string, gpcode string, practice_name string, practice_list_size bigint, events bigint, patients bigint",
    )
    lines = X.extract_lines(report, "demo_rule", dt.date(2020, 5, 1))
    path = str(tmp_path / "extracts")
    X.write_extracts(lines, path)
    X.write_extracts(lines, path)
    back = X.read_back_cells(spark, path).collect()
    expected = X.report_cells(report, "demo_rule").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, expected))
    text = [r.line for r in lines.orderBy("line_no").collect()]
    assert text[0] == "Report date: 2020-05-01"
    assert text[1] == "ehr,gpcode,practice_name,practice_list_size,events,patients"
    assert text[2] == 'SysA,G1,"Alpha, ""North"" & Co",1000,6,2'
    assert text[3] == ",G2,Bêta Médical,,3,1"


def test_unknown_codeset_raises(spark):
    files = spark.createDataFrame([("a.txt", "X\n")], FILES_SCHEMA)
    with pytest.raises(ValueError):
        C.require_codesets(C.codeset_table(files), ["Missing"])


def test_split_lag_equals_window(spark, data_dir, tmp_path):
    from cohortscan.model import Tables

    files = Tables(spark, f"{data_dir}/sf0.1").extract_files()
    by_window = sorted(map(tuple, E.extract_compare_runs(files).collect()), key=repr)
    for parts in (3, 7, 40):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        split = E.extract_compare_runs(files, str(tmp_path / f"scratch{parts}"))
        assert sorted(map(tuple, split.collect()), key=repr) == by_window
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_lag_on_one_hot_key(spark, tmp_path):
    from cohortscan.operators.ordered import lag_within

    # one key holds most rows, so the range partitioner must cut it across partitions
    rows = [("hot", i, i * 10) for i in range(500)] + [("cold", i, i) for i in range(0, 20, 3)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = {(r.k, r.o): (r.prev_o, r.prev_v) for r in lag_within(df, ["k"], ["o"], ["o", "v"], str(tmp_path / "s"), 9).collect()}
    for k in ("hot", "cold"):
        os_ = sorted(o for kk, o, _ in rows if kk == k)
        for prev, cur in zip([None] + os_[:-1], os_):
            v = {o: v for kk, o, v in rows if kk == k}
            assert got[(k, cur)] == (prev, None if prev is None else v[prev])


def test_codeset_folder_reader_matches_table(spark, tmp_path):
    # made-up code lists written as files, one with CRLF endings and a label
    folder = tmp_path / "codesets"
    folder.mkdir()
    contents = {
        "blocked-nose.txt": "AB12.00\tSinus test\r\nAB13.\r\n",
        "haemoglobin-level.txt": "HB1..00\nHB2..11\n",
        "blocked-nose-meta.json": '{"name": "Blocked nose"}',
    }
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    from_folder = C.codeset_table(C.read_codeset_folder(spark, str(folder)))
    from_rows = C.codeset_table(spark.createDataFrame(list(contents.items()), FILES_SCHEMA))
    assert sorted(map(tuple, from_folder.collect())) == sorted(map(tuple, from_rows.collect()))
    assert ("BlockedNose", "AB12.", None) in {tuple(r) for r in from_folder.collect()}


def test_whole_numbers_of_any_length(spark):
    from cohortscan.sources.extracts import _whole_number

    cells = ["1234567890123456789", "0" * 30 + "7", " 12 ", "1.5", "x", "9" * 19, None]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(_whole_number(F.col("c"))).collect()
    assert [r[0] for r in rows] == [1234567890123456789, 7, 12, None, None, None, None]


def test_practice_keys_fold_accents_of_every_script(spark):
    from cohortscan.functions.text import fold_key

    pairs = [("が1", "か1"), ("\u1112\u1161\u11ab", "한"), ("\U0001d15e", "\U0001d157"), ("ொ", "\u0bc6\u0bbe"), ("É ", "e")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fold_key("a"), fold_key("b")).collect()
    assert all(r[0] == r[1] for r in rows)
