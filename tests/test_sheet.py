"""Sheet export ingestion against SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credora import schema as S
from credora.plans import sheet as SP
from credora.sources import sheet as SH
from conftest import compare_sql

KEYS = {
    "read_coded_table": ["source_file", "line_no"],
    "sheet_code_dictionary": ["code", "name"],
    "load_account_sheet": ["source_file", "line_no"],
    "prepare_feature_table": ["source_file", "line_no"],
    "describe_sheet_cells": ["code"],
    "refresh_account_table": ["id"],
}


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    compare_sql(getattr(SP, name)(spark, path), path, getattr(SP, name.upper() + "_SQL"), KEYS[name],
                rel=1e-9, abs_=1e-9)


def test_parsing_rules(spark):
    # made-up cells covering every parsing case
    cells = [" 50000.0 ", "120,000", "n/a", "NaN", "", None, "1e3", "-2", "+.5", "1.0", "0x10", "1d"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(SH.parse_number("c").alias("v")).collect()]
    assert got == [50000.0, None, None, None, None, None, 1000.0, -2.0, 0.5, 1.0, None, None]


def test_name_rows_found_anywhere(spark):
    # made-up export rows: name rows at the top, mid-file and in the label cell
    rows = [
        ("f1", 1, "ID", "LIMIT_BAL") + (None,) * 23,
        ("f1", 2, "7", "1000") + ("0",) * 22 + ("1",),
        ("f1", 3, "8", " LIMIT_BAL ") + (None,) * 23,
        ("f2", 1, "9", "2000") + ("0",) * 22 + ("0.0",),
        ("f2", 2, None, None) + (None,) * 22 + ("default payment next month",),
        ("f2", 3, "10", "3000") + ("0",) * 22 + ("",),
    ]
    df = spark.createDataFrame(rows, S.SHEET_SCHEMA)
    typed = SH.typed_accounts(df).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no, r.id, r.default_next_month) for r in typed] == [("f1", 2, 7, 1), ("f2", 1, 9, 0)]
    assert SH.code_dictionary(df).filter(F.col("code") == "X1").collect()[0].name_rows == 2


def test_profile_report_sections(spark, medium):
    secs = {r.section for r in SP.profile_account_sheet(spark, medium).select("section").distinct().collect()}
    assert secs == {"dictionary", "shape", "summary", "gaps", "class_balance", "target_correlation", "class_stats"}


def export(file, line, account, limit, label):
    """A made-up export row with a credit limit and a label."""
    return (file, line, account, limit) + ("0",) * 22 + (label,)


def test_latest_usable_export_wins(spark):
    sheet = spark.createDataFrame([
        export("b", 1, "1", "100", "0"), export("a", 9, "1", "200", "1"), export("b", 2, "1", "n/a", "1"),
        export("b", 3, "1", "400", ""), export("B", 7, "2", "500", "0"), export("b", 4, "x", "600", "0"),
        export("b", 5, None, "700", None), export("b", 6, "ID", "LIMIT_BAL", None),
    ], S.SHEET_SCHEMA)
    rest = (0,) * 4 + (0,) * 6 + (1.0,) * 12
    stored = spark.createDataFrame([(1, 1.0, *rest, 0), (3, float("nan"), *rest, None), (3, float("nan"), *rest, None)], S.ACCOUNTS_SCHEMA)
    merged = SH.merge_exports(stored, sheet)
    rows = {r.id: (r.limit_bal, r.default_next_month) for r in merged.collect()}
    assert rows[1] == (None, 1) and rows[2] == (500.0, 0) and str(rows[3]) == "(nan, None)" and len(rows) == 3
    aside = {(r.line_no, r.x1, r.reason) for r in SH.unusable_rows(sheet).collect()}
    assert aside == {(3, "400", "no readable label"), (4, "600", "no readable id"), (5, "700", "no readable id or label")}


def test_refresh_is_repeatable_and_accounts_for_every_row(spark, odd, tmp_path):
    first = SP.refresh_account_table(spark, odd, str(tmp_path / "out"))
    sheet = spark.read.parquet(f"{odd}/account_sheet.parquet")
    again = SH.merge_exports(first, sheet)
    assert first.exceptAll(again).count() == 0 == again.exceptAll(first).count()
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside.parquet")).count()
    usable = SH.typed_accounts(sheet).filter("id is not null").count()
    assert sheet.filter(SH.is_name_row()).count() + usable + aside == sheet.count()
