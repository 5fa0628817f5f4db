"""Log folders, printed totals and member names, on logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from tillscope.plans import receipts as jobs
from tillscope.schemas import RECEIPT_FILES_SCHEMA
from tillscope.sources import receipt_logs
from tillscope.sources.log_folders import read_log_folders

from .conftest import data_root
from .sales import random_log

T0 = dt.datetime(2025, 3, 9, 1, 0, 0, tzinfo=dt.timezone.utc)


def logs_of(spark, files: dict[str, bytes]):
    rows = [(f"file:/x/{name}", T0, len(content), bytearray(content)) for name, content in files.items()]
    return receipt_logs.scan_receipt_logs(spark.createDataFrame(rows, RECEIPT_FILES_SCHEMA))


def test_folders_are_read_whatever_names_start_with(spark, scratch_dir):
    names = ["01-20250308.TXT", "_02-20250308.TXT", ".03-20250308.TXT", "04 50% +x-20250308.TXT", "é-20250308.TXT"]
    texts = {name: random_log(i, receipts=5)[0].encode() for i, name in enumerate(names)}
    other = random_log(99, receipts=5)[0].encode()
    ignored = {"05.txt": other, "06.TXT.bak": other, "deeper/07.TXT": other}
    os.makedirs(f"{scratch_dir}/one/deeper")
    os.makedirs(f"{scratch_dir}/two words")
    os.makedirs(f"{scratch_dir}/none")
    for name, content in {**texts, **ignored, "08.TXT": b""}.items():
        with open(f"{scratch_dir}/one/{name}", "wb") as file:
            file.write(content)
    with open(f"{scratch_dir}/two words/{names[0]}", "wb") as file:
        file.write(texts[names[0]])
    folders = [f"{scratch_dir}/{name}" for name in ("one", "two words", "none")]
    got = jobs.log_folders_to_raw_stage(spark, folders, output_dir=f"{scratch_dir}/out")
    once = jobs.raw_lines(logs_of(spark, texts))
    twice = once.filter(once.source_file == names[0])
    expected = once.unionAll(twice)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert {r.source_file for r in got.select("source_file").distinct().collect()} == set(names)
    with pytest.raises(FileNotFoundError):
        read_log_folders(spark, [f"{scratch_dir}/none"])
    with open(f"{scratch_dir}/none/09.TXT", "wb") as file:
        file.write(b"no sale today")
    with pytest.raises(ValueError, match="no product line"):
        jobs.log_folders_to_raw_stage(spark, [f"{scratch_dir}/none"], output_dir=f"{scratch_dir}/out")


RECEIPTS = """TOTAL : 999
 : 08-03-25/09:00:00 AB12/00001/1/XYZ
0000042 TEA 250ML
  #    3      4.000   1.000       11.000
       Potongan :   3 x    -200       -600
TOTAL BELANJA   :   10.400
       Potongan :   1 x    -400       -400
TOTAL : 1
 : 08-03-25/09:01:00 AB12/00002/1/XYZ
SUBTOTAL : 5
total : 5
TOTAL : 5 IDR
 : 08-03-25/09:01:00 AB12/00002/1/XYZ
0000044 RETURNED SOAP
  #   -1      2.000       0       -2.000
TOTAL:-2.000
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extracted_totals_sum_to_the_raw_stage(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    found = jobs.reconcile_printed_totals(spark, data_dir).agg({"extracted_total": "sum", "lines": "sum"}).first()
    raw = jobs.raw_lines(receipt_logs.scan_receipt_logs(jobs.deliveries(spark, data_dir))).agg({"line_total": "sum", "*": "count"}).first()
    assert (found["sum(extracted_total)"], found["sum(lines)"]) == (raw["sum(line_total)"], raw["count(1)"])


# Made-up members in each encoding; only the first three lines of a file name one.
MEMBERS = " Nama Anggota : SITI ÀÉ{0}\r\nnama\xa0anggota:BUDI\nNAMA ANGGOTA\t:\nNama Kasir : {0}\nX Nama Anggota : {0}\nNama Anggota {0}: Y"


def expected_redaction(content: bytes, encoding: str) -> tuple[bytes, int]:
    lines = content.decode(encoding).splitlines(keepends=True)
    out, members = [], 0
    for line in lines:
        found = re.match(r"\s*nama anggota\s*:", line, re.I)
        members += bool(found)
        end = line[len(line.splitlines()[0]) :] if line.splitlines() else line
        out.append(found.group() + end if found else line)
    return "".join(out).encode(encoding), members


def test_member_names_are_removed_and_nothing_else(spark):
    files = {
        "1.TXT": (MEMBERS.format("\u2028Nama Anggota: Z🎈"), "utf-8"),
        "2.TXT": (MEMBERS.format("€…"), "cp1252"),
        "3.TXT": (MEMBERS.format("\x81\x85Nama Anggota :Q"), "latin-1"),
        "4.TXT": ("nobody here\r\n\r", "utf-8"),
        "5.TXT": ("", "utf-8"),
    }
    given = {name: text.encode(encoding) for name, (text, encoding) in files.items()}
    got = {r.source_file: (bytes(r.content), r.member_lines) for r in receipt_logs.redact_member_names(logs_of(spark, given)).collect()}
    assert got == {name: expected_redaction(given[name], encoding) for name, (_, encoding) in files.items()}
    assert got["4.TXT"] == (given["4.TXT"], 0) and got["5.TXT"] == (b"", 0)
