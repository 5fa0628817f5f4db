"""Receipt-log scanning, decoding and extraction."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tillscope.plans import receipts as jobs
from tillscope.schemas import RECEIPT_FILES_SCHEMA
from tillscope.sources import receipt_logs

from .sales import random_log

T0 = dt.datetime(2025, 3, 9, 1, 0, 0, tzinfo=dt.timezone.utc)

# A made-up log exercising every grammar rule: an orphan item before any
# header, a promotion straight after a header, immediate discounts, promotions
# across a totals line, an excise marker, a return that closes nothing, a name
# split from its quantity by a blank line, an impossible date, an empty name
# and a repeated scan.
EDGE_LOG = """1111111 ORPHAN ITEM
  #    1      1.000       0        1.000
 : 08-03-25/09:00:00 AB12/00001/1/XYZ
       Potongan :   1 x    -500       -500
0000042 TEA 250ML
  #    3      4.000   1.000       11.000
       Potongan :   3 x    -200       -600
TOTAL                             10.400
       Potongan :   1 x    -400       -400
0000043 CIGARS 12S   **
  #    1     30.000       0       30.000
0000044 RETURNED SOAP
  #   -1      2.000       0       -2.000
       Potongan :   1 x    -100       -100
0000045 SPLIT PAIR

  #    1      7.000       0        7.000
       Potongan :   1 x    -700       -700
 : 31-02-25/09:05:00 AB12/00002/1/XYZ
0000042 TEA 250ML
  #    1      4.000       0        4.000
 : 08-03-25/09:10:00 AB12/00003/1/XYZ
0000046 **
  #    1      1.000       0        1.000
0000042 TEA 250ML
  #    1      4.000       0        4.000
0000042 TEA 250ML
  #    1      4.000       0        4.000
"""


def listing(spark, files: list[tuple[str, bytes, dt.datetime]]):
    rows = [(path, when, len(content), bytearray(content)) for path, content, when in files]
    return spark.createDataFrame(rows, RECEIPT_FILES_SCHEMA)


def extract(spark, files):
    logs = receipt_logs.scan_receipt_logs(listing(spark, files))
    return jobs.raw_lines(logs)


def test_edge_log_rows(spark):
    rows = extract(spark, [("file:/x/07-20250308.TXT", EDGE_LOG.encode(), T0)]).collect()
    got = sorted(
        (r.transaction_id[-9:-6], r.product_code, r.product_name, r.quantity, r.line_total, r.line_discount, r.is_excise)
        for r in rows
    )
    assert got == sorted(
        [
            ("001", "0000042", "TEA 250ML", 3, 10000, 2000, False),
            ("001", "0000043", "CIGARS 12S", 1, 29900, 100, True),
            ("002", "0000042", "TEA 250ML", 1, 4000, 0, False),
            ("003", "0000046", "", 1, 1000, 0, True),
            ("003", "0000042", "TEA 250ML", 1, 4000, 0, False),
            ("003", "0000042", "TEA 250ML", 1, 4000, 0, False),
        ]
    )
    times = {r.transaction_id: r.transaction_datetime for r in rows}
    assert times["AB12/00002/1/XYZ"] is None
    assert times["AB12/00001/1/XYZ"] == dt.datetime(2025, 3, 8, 9, 0, 0)
    assert {r.station for r in rows} == {"07"}
    assert all(r.transaction_uid.startswith("07-20250308.TXT::AB12/") for r in rows)


def test_edge_log_cleaning_audit(spark):
    from tillscope.operators import cleaning

    raw = extract(spark, [("file:/x/07-20250308.TXT", EDGE_LOG.encode(), T0)])
    report = cleaning.cleaning_report(raw).first().asDict()
    assert report["rows_in"] == 6
    assert report["duplicates_removed"] == 1
    assert report["missing_removed"] == 2
    assert report["rows_out"] == 3


def test_line_endings_encodings_and_centuries(spark):
    # Made-up files: CRLF endings, a cp1252 byte 0x80 (euro sign), a Latin-1
    # file with the undefined byte 0x81, and two-digit years 68 and 69.
    crlf = " : 01-01-25/10:00:00 S/1\r\n1000001 A\r\n  #  1  1.000  0  1.000\r\n"
    cp1252 = b" : 01-01-68/10:00:00 S/2\n1000002 CAF\x80\n  #  1  2.000  0  2.000\n"
    latin = b" : 01-01-69/10:00:00 S/3\n1000003 X\x81Y\n  #  1  3.000  0  3.000\n"
    files = [
        ("file:/x/01-20250101.TXT", crlf.encode(), T0),
        ("file:/x/02-20680101.TXT", cp1252, T0),
        ("file:/x/03-19690101.TXT", latin, T0),
    ]
    rows = {r.product_code: r for r in extract(spark, files).collect()}
    assert rows["1000001"].product_name == "A"
    assert rows["1000002"].product_name == "CAF€"
    assert rows["1000002"].transaction_datetime.year == 2068
    assert rows["1000003"].product_name == "X\x81Y"
    assert rows["1000003"].transaction_datetime.year == 1969
    lines = receipt_logs.decode_receipt_lines(receipt_logs.scan_receipt_logs(listing(spark, files))).collect()
    enc = {r.source_file: r.encoding for r in lines}
    assert enc == {"01-20250101.TXT": "utf-8", "02-20680101.TXT": "cp1252", "03-19690101.TXT": "latin-1"}
    assert max(r.line_no for r in lines if r.source_file == "01-20250101.TXT") == 2


def test_splitlines_semantics(spark):
    text = "a\r\nb\x1dc d\n\ne\n"
    files = [("file:/x/01-20250101.TXT", text.encode(), T0), ("file:/x/02-20250101.TXT", b"", T0)]
    lines = receipt_logs.decode_receipt_lines(receipt_logs.scan_receipt_logs(listing(spark, files))).collect()
    got = [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.source_file == "01-20250101.TXT"]
    assert got == text.splitlines()
    assert not [r for r in lines if r.source_file == "02-20250101.TXT"]


def test_versions_extensions_and_missing(spark):
    full = EDGE_LOG.encode()
    early = T0 - dt.timedelta(hours=1)
    files = [
        ("file:/x/07-20250308.TXT", full[:200], early),
        ("file:/x/07-20250308.TXT", full, T0),
        ("file:/x/07-20250308.txt", full, T0),
        ("file:/x/07-20250308.TXT.bak", full, T0),
    ]
    logs = receipt_logs.scan_receipt_logs(listing(spark, files)).collect()
    assert [(r.source_file, len(r.content)) for r in logs] == [("07-20250308.TXT", len(full))]
    audit = receipt_logs.redelivered_file_versions(listing(spark, files)).collect()
    assert len(audit) == 1 and audit[0].deliveries == 2 and audit[0].earlier_are_prefixes
    with pytest.raises(FileNotFoundError):
        receipt_logs.scan_receipt_logs(listing(spark, files[2:]))


def test_rendered_receipts_are_extracted_again(spark):
    logs = {f"{station:02d}-20250308.TXT": random_log(station) for station in range(1, 9)}
    found: dict[str, list] = {name: [] for name in logs}
    for r in extract(spark, [(f"file:/x/{name}", text.encode(), T0) for name, (text, _) in logs.items()]).collect():
        found[r.source_file].append((r.transaction_id, r.product_code, r.product_name, r.quantity, r.line_total, r.line_discount, r.is_excise))
    for name, (_, lines) in logs.items():
        assert sorted(found[name]) == sorted(lines)


def test_many_superseded_and_tied_deliveries(spark):
    # Of 300 made-up paths each is delivered three times; half of them tie on time and length.
    files = []
    for i in range(300):
        last = T0 if i % 2 else T0 - dt.timedelta(hours=1)
        files += [(f"file:/x/{i}-20250308.TXT", body, when) for body, when in ((b"a", T0 - dt.timedelta(days=1)), (b"bb", last), (b"cc", T0))]
    kept = receipt_logs.scan_receipt_logs(listing(spark, files)).collect()
    assert len(kept) == 300 and {bytes(r.content) for r in kept} == {b"cc"}


def test_a_run_without_lines_leaves_the_stage_as_it_was(spark, scratch_dir):
    good = receipt_logs.scan_receipt_logs(listing(spark, [("file:/x/07-20250308.TXT", EDGE_LOG.encode(), T0)]))
    empty = receipt_logs.scan_receipt_logs(listing(spark, [("file:/x/07-20250308.TXT", b"no sale", T0)]))
    assert jobs.write_raw_stage(good, f"{scratch_dir}/raw").count() == 6
    with pytest.raises(ValueError, match="no product line"):
        jobs.write_raw_stage(empty, f"{scratch_dir}/raw")
    assert spark.read.parquet(f"{scratch_dir}/raw").count() == 6


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_replaced_deliveries_do_not_move_contents(spark, sf001, scratch_dir):
    files = spark.read.parquet(f"{sf001}/receipt_files.parquet").filter(F.col("length") > 0)
    late = (F.col("modification_time") + F.expr("INTERVAL 1 DAY")).alias("modification_time")
    again = files.limit(3).select("path", late, (F.col("length") + 1).alias("length"), F.concat("content", F.lit(b"\n")).alias("content"))
    files.unionByName(again).write.parquet(f"{scratch_dir}/deliveries")
    deliveries = spark.read.parquet(f"{scratch_dir}/deliveries")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 100_000)
    try:
        current = receipt_logs.current_versions(deliveries)
        assert current.count() == files.select("path").distinct().count()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            current.explain("formatted")
        exchanges = [node for node in out.getvalue().split("\n\n") if "Exchange\n" in node and "content" in node]
        assert "Join" in out.getvalue() and not exchanges
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redelivery_audit_matches_python(spark, folder):
    from .conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    table = pq.read_table(f"{data_dir}/receipt_files.parquet").to_pylist()
    by_path: dict[str, list] = {}
    for r in table:
        by_path.setdefault(r["path"], []).append(r)
    expected = {}
    for path, rows in by_path.items():
        if len(rows) < 2:
            continue
        kept = max(rows, key=lambda r: (r["modification_time"], len(r["content"]), bytes(r["content"])))
        expected[path] = (
            len(rows),
            len({bytes(r["content"]) for r in rows}),
            kept["modification_time"].replace(tzinfo=None),
            kept["length"],
            all(bytes(kept["content"]).startswith(bytes(r["content"])) for r in rows),
        )
    got = {
        r.path: (r.deliveries, r.distinct_contents, r.kept_time.replace(tzinfo=None), r.kept_length, r.earlier_are_prefixes)
        for r in jobs.redelivered_file_versions(spark, data_dir).collect()
    }
    assert got == expected
