"""Ingestion of raw spreadsheet exports of new accounts.

Exports arrive as all-text rows: a first column holding the account number
(``c0``), cells under codes X1..X23 and the label cell Y. Most files repeat a
header row of column names, at the top or anywhere in the file, so name rows
are recognised by content -- a cell equal to ``LIMIT_BAL`` or ``default payment
next month`` once surrounding white space is removed -- never by position.
Cells are parsed strictly: a decimal number with optional sign, point and
exponent; anything else (``n/a``, ``NaN``, ``120,000``, blanks) is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora import schema as S

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
CELL_COLUMNS = ["c0"] + S.SHEET_CODE_COLUMNS

# Sheet code columns in account-table order: x1 -> limit_bal ... y -> label.
CODE_TO_NAME = dict(zip(S.SHEET_CODE_COLUMNS, S.ACCOUNT_COLUMNS[1:]))


def stripped(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_name_row() -> Column:
    """True for a header row of column names, whatever its line."""
    cond = F.lit(False)
    for c in CELL_COLUMNS:
        s = stripped(c)
        cond = cond | F.coalesce(s.isin(*S.NAME_ROW_MARKERS), F.lit(False))
    return cond


def coded_rows(sheet: DataFrame) -> DataFrame:
    """Data rows in the code layout: name rows removed, cells kept as text."""
    return sheet.filter(~is_name_row()).select("source_file", "line_no", *S.SHEET_CODE_COLUMNS)


def parse_number(c: Column | str) -> Column:
    s = stripped(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    s = stripped(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def typed_cells() -> dict[str, Column]:
    """Account columns read from the cells of a data row.

    Integer columns take the number truncated toward zero (``1.0`` gives 1).
    """
    cols = {S.ID: parse_integer("c0")}
    for code, name in CODE_TO_NAME.items():
        x = parse_number(code)
        cols[name] = x.try_cast("int") if name in S.INT_COLUMNS else x
    return cols


def typed_accounts(sheet: DataFrame) -> DataFrame:
    """Name rows dropped, codes renamed, numbers parsed, unlabelled rows dropped.

    Repeated exports of an account are kept: nothing is deduplicated.
    """
    cols = [c.alias(name) for name, c in typed_cells().items()]
    return sheet.filter(~is_name_row()).select("source_file", "line_no", *cols).filter(F.col(S.LABEL).isNotNull())


def merge_exports(accounts: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per account: its latest usable export, or the stored row if it has none.

    The latest export has the greatest file name, then the greatest line number, and is
    taken whole, gaps included. Exports without a readable id or label don't count. One
    aggregate over both tables decides, so merging the same exports again changes nothing.
    """
    whole = F.struct(*S.ACCOUNT_COLUMNS).alias("account")
    stored = accounts.select(S.ID, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no"), whole)
    exported = typed_accounts(sheet).filter(F.col(S.ID).isNotNull()).select(S.ID, "source_file", "line_no", whole)
    age = F.struct(F.col("source_file").isNotNull(), "source_file", "line_no")
    latest = stored.unionByName(exported).groupBy(S.ID).agg(F.max_by("account", age).alias("account"))
    return latest.select("account.*")


def unusable_rows(sheet: DataFrame) -> DataFrame:
    """Data rows that give no account, with their cells as stored and the reason."""
    cells = typed_cells()
    no_id, no_label = cells[S.ID].isNull(), cells[S.LABEL].isNull()
    reason = (F.when(no_id & no_label, "no readable id or label").when(no_id, "no readable id").when(no_label, "no readable label"))
    return sheet.filter(~is_name_row()).withColumn("reason", reason).filter("reason is not null")


def code_dictionary(sheet: DataFrame) -> DataFrame:
    """(code, name, name_rows) pairs read from the name header rows."""
    names = sheet.filter(is_name_row())
    cells = F.explode(F.array(*[
        F.struct(F.lit(c.upper()).alias("code"), stripped(c).alias("name")) for c in S.SHEET_CODE_COLUMNS
    ])).alias("p")
    pairs = names.select(cells).select("p.code", "p.name").filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return pairs.groupBy("code", "name").agg(F.count(F.lit(1)).alias("name_rows"))


def describe_cells(sheet: DataFrame) -> DataFrame:
    """Per code column: filled cells, distinct values, most frequent value
    (smallest in code-point order on ties) and its count.

    Cells are counted per distinct value in one partial aggregate, then each
    column's summary is a small aggregate over its distinct values.
    """
    rows = coded_rows(sheet)
    long = rows.unpivot([], S.SHEET_CODE_COLUMNS, "column", "value").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    summary = per_value.groupBy("column").agg(
        F.sum("c").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("c").alias("freq"),
    )
    codes = F.explode(F.array(*[F.lit(c) for c in S.SHEET_CODE_COLUMNS])).alias("column")
    frame = sheet.sparkSession.range(1).select(codes)
    return frame.join(summary, on="column", how="left").select(
        F.upper("column").alias("code"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        "top",
        F.coalesce("freq", F.lit(0)).cast("long").alias("freq"),
    )
