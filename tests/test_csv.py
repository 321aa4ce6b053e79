import math

import pytest
from pyspark.sql import functions as F

from shopflow.operators.decode import decode_messages
from shopflow.operators.publish import export_messages, first_rows
from shopflow.schema import CSV_HEADER, CSV_LINE_SCHEMA, EVENT_COLUMNS
from shopflow.sources.csv_export import csv_bad_lines, csv_scan, line_kind, read_export_lines, scan_export_files
from shopflow.sources.tables import read_csv_lines
from tests.conftest import data_dir
from tests.reference_parsers import FIELDS, parse_csv_line


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_scan_matches_reference_parser(spark, name):
    lines = read_csv_lines(spark, data_dir(name))
    got = {(r.file_name, r.line_no): r for r in csv_scan(lines).collect()}
    want = {}
    for r in lines.collect():
        parsed = parse_csv_line(r.line)
        if parsed is not None:
            want[(r.file_name, r.line_no)] = parsed
    assert set(got) == set(want)
    for key, parsed in want.items():
        for f in FIELDS:
            assert got[key][f] == parsed[f], (key, f)


def test_lines_are_covered_once(spark):
    lines = read_csv_lines(spark, data_dir("odd"))
    kinds = lines.select(line_kind(F.col("line")).alias("k")).groupBy("k").count().collect()
    total = sum(r["count"] for r in kinds)
    assert total == lines.count()
    by_kind = {r.k: r["count"] for r in kinds}
    assert by_kind["data"] == csv_scan(lines).count()
    assert by_kind.get("bad", 0) == csv_bad_lines(lines).count()


def test_small_lines(spark):
    # Made-up export lines; lines 7 and 8 are malformed on purpose.
    rows = [
        ("f", 1, CSV_HEADER),
        ("f", 2, '2019-10-01 00:00:00 UTC,view,10,2000000000000000001,home.lamp,acme,9.5,1,s1'),
        ("f", 3, '2019-10-01 00:00:30 UTC,cart,10,2000000000000000001,,acme,9.5,1,s1\r'),
        ("f", 4, '2019-10-01 00:01:00,view,11,2,home.desk,N/A,80.0,2,s2'),
        ("f", 5, '2019-10-01T00:03:00Z,purchase,11,2,home.desk,"foo, ""bar""",,2,'),
        ("f", 6, ''),
        ("f", 7, 'too,few,cells'),
        ("f", 8, '2019-10-01 00:03:00,view,1,2,c,"open,1.0,2,s'),
        ("f", 9, '2019-02-30 00:00:00,view, 5,2,c,b,1e2,99999999999999999999,s'),
        ("f", 10, CSV_HEADER),
    ]
    lines = spark.createDataFrame(rows, CSV_LINE_SCHEMA)
    scan = {r.line_no: r for r in csv_scan(lines).collect()}
    assert sorted(scan) == [2, 3, 4, 5, 9]
    assert scan[3].category_code is None
    assert scan[4].brand is None
    assert scan[5].brand == 'foo, "bar"' and scan[5].price is None and scan[5].user_session is None
    assert scan[9].event_time is None and scan[9].product_id is None and scan[9].user_id is None
    assert scan[9].price == 100.0
    assert sorted(r.line_no for r in csv_bad_lines(lines).collect()) == [7, 8]
    kept = first_rows(csv_scan(lines), "f", 2).collect()
    assert sorted(r.line_no for r in kept) == [2, 3]


def test_published_messages_decode_to_scan(spark):
    lines = read_csv_lines(spark, data_dir("odd"))
    published = export_messages(lines).select(
        "file_name", "line_no", F.col("value").alias("msg_value")
    )
    decoded = decode_messages(published, keep=["file_name", "line_no"])
    scan = csv_scan(lines)

    def rows(df):
        return sorted(
            tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)
            for r in df.select("file_name", "line_no", *EVENT_COLUMNS).collect()
        )

    assert rows(decoded) == rows(scan)


def test_read_export_lines_numbers_lines(spark, tmp_path):
    text = "\n".join([CSV_HEADER] + [f"2019-10-01 00:00:0{i % 10},view,{i},1,c,b,1.0,1,s" for i in range(500)])
    path = tmp_path / "export.csv"
    path.write_text(text + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_export_lines(spark, str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(text.split("\n"), start=1))


def test_scan_export_files(spark, tmp_path):
    path = tmp_path / "day.csv"
    path.write_text(
        CSV_HEADER + "\n"
        + '2019-10-01 00:00:00 UTC,view,10,2000000000000000001,home.lamp,"acme, inc",9.5,1,s1\n'
        + "2019-10-01 00:00:30 UTC,cart,10,2000000000000000001,NA,acme,9.5,1,s1\n"
    )
    rows = scan_export_files(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.brand, r.category_code) for r in rows] == [(2, "acme, inc", "home.lamp"), (3, "acme", None)]
