"""Bronze parsing of delivered extract lines: exact field rules, reject reasons, the per-file
reject limit, and reading real files with line numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.schemas import SOURCE_LINES
from strata.sources import extracts

D = dt.date
CUST_FILE = "landing/d000/source_crm/cust_info.csv"
LOC_FILE = "landing/d000/source_erp/LOC_A101.csv"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, SOURCE_LINES)


# Delivered lines made up for the test, deliberately malformed ones included.
CUST_LINES = [
    (CUST_FILE, 1, "CST_ID,Whatever,Header,Case,Does,Not,Matter"),
    (CUST_FILE, 2, "1,AW1, Ann ,Lee,S,F,2020-01-31"),          # padding kept
    (CUST_FILE, 3, "2,AW2,,,,,"),                               # empty fields are NULL
    (CUST_FILE, 4, '3,AW3,"Quoted",Name,M,M,2020-02-29'),       # quotes are data
    (CUST_FILE, 5, '4,AW4,"Smith, Jr",X,M,M,2020-01-01'),       # a quoted comma still splits
    (CUST_FILE, 6, "x5,AW5,A,B,S,F,2020-01-01"),                # text in an integer field
    (CUST_FILE, 7, "6,AW6,A,B,S,F,2021-02-29"),                 # impossible date
    (CUST_FILE, 8, "7,AW7,A,B,S,F,2021-2-01"),                  # date written differently
    (CUST_FILE, 9, "8,AW8," + "x" * 51 + ",B,S,F,2020-01-01"),  # text over 50 characters
    (CUST_FILE, 10, "9,AW9,A,B,S,F"),                           # a field too few
    (CUST_FILE, 11, "+10,AW10,A,B,S,F,2020-01-01"),             # a sign other than minus
    (CUST_FILE, 12, "99999999999999999999,AW,A,B,S,F,2020-01-01"),  # beyond bigint
    (CUST_FILE, 13, "-11,AW11," + "y" * 50 + ",B,S,F,2020-01-01"),  # exactly 50 is fine
    (CUST_FILE, 14, "1,AW1, Ann ,Lee,S,F,2020-01-31"),          # a repeated line gives a repeated row
    (LOC_FILE, 1, "CID,CNTRY"),
    (LOC_FILE, 2, "AW-1, de "),
]


def test_accepted_rows_follow_the_field_rules(spark):
    out = extracts.load_extract(lines_df(spark, CUST_LINES), "crm_cust_info").collect()
    got = sorted((tuple(r) for r in out), key=repr)
    want = sorted([
        (1, "AW1", " Ann ", "Lee", "S", "F", D(2020, 1, 31)),
        (1, "AW1", " Ann ", "Lee", "S", "F", D(2020, 1, 31)),
        (2, "AW2", None, None, None, None, None),
        (3, "AW3", '"Quoted"', "Name", "M", "M", D(2020, 2, 29)),
        (-11, "AW11", "y" * 50, "B", "S", "F", D(2020, 1, 1)),
    ], key=repr)
    assert got == want


def test_reject_lines_give_reasons(spark):
    out = extracts.reject_lines(lines_df(spark, CUST_LINES)).collect()
    assert sorted((r.line_no, r.reason) for r in out) == [
        (5, "fields"), (6, "value"), (7, "value"), (8, "value"), (9, "value"), (10, "fields"),
        (11, "value"), (12, "value"),
    ]
    assert {r.line for r in out if r.line_no == 5} == {'4,AW4,"Smith, Jr",X,M,M,2020-01-01'}


def test_other_kinds_are_ignored_by_the_quarantine(spark):
    rows = [("landing/d000/other/file.csv", 2, "garbage")]
    assert extracts.reject_lines(lines_df(spark, rows)).count() == 0


def test_more_than_ten_rejects_in_one_file_fail_the_load(spark):
    bad = [(CUST_FILE, 1, "header")] + [(CUST_FILE, i, "x,y") for i in range(2, 13)]
    with pytest.raises(extracts.ExtractLoadError):
        extracts.load_extract(lines_df(spark, bad), "crm_cust_info")
    ten = [(CUST_FILE, 1, "header")] + [(CUST_FILE, i, "x,y") for i in range(2, 12)]
    assert extracts.load_extract(lines_df(spark, ten), "crm_cust_info").count() == 0


def test_reading_files_numbers_lines_per_file(spark, tmp_path):
    written = {}
    for folder, n in (("d000", 5), ("d001", 3)):
        path = tmp_path / folder / "source_erp"
        path.mkdir(parents=True)
        content = ["CID,CNTRY"] + [f"AW-{folder}-{i},DE" for i in range(n)]
        (path / "LOC_A101.csv").write_text("\n".join(content) + "\n")
        written[folder] = content
    lines = extracts.read_extract_files(spark, f"{tmp_path}/*/source_erp/LOC_A101.csv").collect()
    got = sorted((r.file_name.split("/")[-3], r.line_no, r.line) for r in lines)
    want = sorted((f, i + 1, text) for f, content in written.items() for i, text in enumerate(content))
    assert got == want


def test_reading_files_numbers_lines_across_splits(spark, tmp_path):
    path = tmp_path / "d000" / "source_crm"
    path.mkdir(parents=True)
    content = ["header"] + [f"{i},line number {i + 2} padded {'z' * 40}" for i in range(20000)]
    (path / "sales_details.csv").write_text("\n".join(content) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "65536")
    try:
        df = extracts.read_extract_files(spark, str(path / "sales_details.csv"))
        rows = df.collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((r.line_no, r.line) for r in rows) == [(i + 1, t) for i, t in enumerate(content)]


def test_load_csv_reads_delivered_files(spark, tmp_path):
    path = tmp_path / "d000" / "source_erp"
    path.mkdir(parents=True)
    (path / "PX_CAT_G1V2.csv").write_text("ID,CAT,SUBCAT,MAINTENANCE\nAC_BA, Accessories ,Bags,No\nCO_XX,,,\n")
    rows = extracts.load_csv(spark, str(path / "PX_CAT_G1V2.csv"), "erp_px_cat_g1v2").collect()
    assert sorted(tuple(r) for r in rows) == [("AC_BA", " Accessories ", "Bags", "No"), ("CO_XX", None, None, None)]


def test_crlf_files_without_final_newline(spark, tmp_path):
    # A made-up extract exported with Windows line endings and no newline after the last line.
    path = tmp_path / "d000" / "source_erp"
    path.mkdir(parents=True)
    (path / "LOC_A101.csv").write_bytes(b"CID,CNTRY\r\nAW-1,DE\r\nAW-2, us \r\nAW-3,")
    rows = extracts.load_csv(spark, str(path / "LOC_A101.csv"), "erp_loc_a101").collect()
    assert sorted(tuple(r) for r in rows) == [("AW-1", "DE"), ("AW-2", " us "), ("AW-3", None)]
    lines = extracts.read_extract_files(spark, str(path / "LOC_A101.csv")).collect()
    assert sorted((r.line_no, r.line) for r in lines) == [
        (1, "CID,CNTRY"), (2, "AW-1,DE"), (3, "AW-2, us "), (4, "AW-3,")
    ]
