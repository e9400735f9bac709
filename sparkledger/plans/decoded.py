"""Jobs over decoded workbook rows (a ``sheet_cells`` table).

Each job takes a session and the folder holding ``sheet_cells.parquet``.
Repeated rows (same path, sheet and row position) count once.  The SQL
constants state the same results over a view ``sheet_cells`` as independent
checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions import cells as conv
from sparkledger.operators import ingest
from sparkledger.session import fresh_work_dir
from sparkledger.sources.storage import write_parquet


def sheet_cells_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/sheet_cells.parquet"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(sheet_cells_path(folder))


def _number_cells(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    cells = ingest.data_cells(load(spark, folder))
    cell = F.col("cell")
    return cells.filter(cell["kind"].isin(*kinds)).select(
        "path", "sheet", "row_pos", "col", "date1904", cell["num"].alias("num"), cell["text"].alias("text")
    )


_KEY = ("path", "sheet", "row_pos", "col", "num", "text")


def money_round(spark: SparkSession, folder: str) -> DataFrame:
    """Number cells as money: the stored literal rounded to the cent."""
    df = _number_cells(spark, folder, conv.NUMBER_KINDS)
    return df.select(*_KEY, conv.to_money(F.col("num"), F.col("text"), "round").alias("money"))


def money_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Number cells as money by truncating ``num * 100`` (the legacy formula, which can lose a cent)."""
    df = _number_cells(spark, folder, conv.NUMBER_KINDS)
    return df.select(*_KEY, conv.to_money(F.col("num"), F.col("text"), "truncate").alias("money"))


def serial_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells as calendar days in the workbook's date system."""
    df = _number_cells(spark, folder, ("datetime",))
    return df.select(*_KEY, conv.serial_to_date(F.col("num"), F.col("date1904")).alias("day"))


def serial_date_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells by the legacy formula, which moves afternoon times to the next day."""
    df = _number_cells(spark, folder, ("datetime",))
    return df.select(*_KEY, conv.serial_to_date(F.col("num"), day="nearest").alias("day"))


def serial_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Duration cells (days) as whole milliseconds."""
    df = _number_cells(spark, folder, ("duration",))
    return df.select(*_KEY, conv.serial_to_duration_ms(F.col("num")).alias("ms"))


def serial_duration_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Duration cells read the legacy way: the day count taken as milliseconds."""
    df = _number_cells(spark, folder, ("duration",))
    return df.select(*_KEY, conv.serial_to_duration_ms(F.col("num"), unit="ms").alias("ms"))


def cell_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell converted by its kind."""
    return ingest.cell_kinds(load(spark, folder))


def amount_overflow_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Amount cells that cannot be stored as money and so stop a workbook's ingest."""
    return ingest.amount_overflow_cells(load(spark, folder))


_TYPED = ("path", "sheet", "row_pos", "Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah")


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows typed by their workbook's header, rejected workbooks left out, nulls kept."""
    return ingest.ingest_rows(load(spark, folder)).typed.select(*_TYPED)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows holding a value under every header name."""
    return ingest.ingest_rows(load(spark, folder)).complete.select(*_TYPED)


def decoded_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that cannot be combined, with the first reason and where it occurs."""
    return ingest.ingest_rows(load(spark, folder)).rejects


def combine_decoded_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Combine decoded rows into the ledger table, writing it and the rejects list.

    Both tables go to a new folder under the session's checkpoint folder; the
    ledger is returned read back from there.
    """
    result = ingest.ingest_rows(load(spark, folder))
    out = fresh_work_dir(spark, "combined-ledger")
    write_parquet(result.rejects, f"{out}/rejects")
    ledger = result.complete.select("path", "Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah")
    write_parquet(ledger, f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


# Sheets stacked by the union job: January, then February twice.
UNION_REQUEST = ("Jan", "Feb", "Feb")


def union_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Stack January once and February twice of every workbook that has both."""
    return ingest.union_sheets(load(spark, folder), UNION_REQUEST)


# ---------------------------------------------------------------------------
# SQL over a view ``sheet_cells``.

_DISTINCT_ROWS = """
rows AS (SELECT DISTINCT ON (path, sheet, row_pos) * FROM sheet_cells),
cl AS (
  SELECT path, sheet, row_pos, date1904, CAST(i - 1 AS INTEGER) AS col, cells[i] AS c
  FROM rows, range(1, len(cells) + 1) AS t(i)
  WHERE row_pos > 0)
"""

MONEY_ROUND_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text, TRY_CAST(c.text AS DECIMAL(10,2)) AS money
FROM cl WHERE c.kind IN ('int', 'float')
"""

MONEY_TRUNCATE_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text,
       CASE WHEN abs(c.num * 100) < 1e10 THEN CAST(CAST(trunc(c.num * 100) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS money
FROM cl WHERE c.kind IN ('int', 'float')
"""

SERIAL_DATE_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text,
       DATE '1970-01-01' + CAST(floor(c.num) - CASE WHEN date1904 THEN 24107 ELSE 25569 END AS INTEGER) AS day
FROM cl WHERE c.kind = 'datetime'
"""

SERIAL_DATE_NEAREST_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text,
       DATE '1970-01-01' + CAST(floor(c.num - 25568.5) AS INTEGER) AS day
FROM cl WHERE c.kind = 'datetime'
"""

SERIAL_DURATION_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text, CAST(round(c.num * 86400000) AS BIGINT) AS ms
FROM cl WHERE c.kind = 'duration'
"""

SERIAL_DURATION_MS_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.num AS num, c.text AS text, CAST(round(c.num) AS BIGINT) AS ms
FROM cl WHERE c.kind = 'duration'
"""

CELL_KINDS_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT path, sheet, row_pos, col, c.kind AS kind,
       CASE WHEN c.kind = 'int' THEN CAST(c.num AS BIGINT) END AS as_long,
       CASE WHEN c.kind = 'bool' THEN c.num <> 0 END AS as_bool,
       CASE WHEN c.kind = 'string' THEN c.text END AS as_text,
       CASE WHEN c.kind IN ('int', 'float') THEN TRY_CAST(c.text AS DECIMAL(10,2)) END AS as_money,
       CASE WHEN c.kind = 'datetime' THEN DATE '1970-01-01'
            + CAST(floor(c.num) - CASE WHEN date1904 THEN 24107 ELSE 25569 END AS INTEGER) END AS as_date,
       CASE WHEN c.kind = 'duration' THEN CAST(round(c.num * 86400000) AS BIGINT) END AS as_duration_ms
FROM cl
"""

AMOUNT_OVERFLOW_CELLS_SQL = """
WITH rows AS (SELECT DISTINCT ON (path, sheet, row_pos) * FROM sheet_cells),
head AS (
  SELECT path, list_position(list_transform(cells, lambda x: x.text), 'Jumlah') AS pos
  FROM rows WHERE sheet_pos = 0 AND row_pos = 0),
amt AS (
  SELECT r.path, r.sheet, r.row_pos, r.cells[h.pos] AS c
  FROM rows r JOIN head h USING (path)
  WHERE h.pos IS NOT NULL AND r.row_pos > 0 AND len(r.cells) >= h.pos)
SELECT path, sheet, row_pos, c.kind AS kind, c.text AS text
FROM amt
WHERE c.kind IN ('string', 'bool', 'datetime', 'duration')
   OR (c.kind IN ('int', 'float') AND TRY_CAST(c.text AS DOUBLE) IS NOT NULL
       AND TRY_CAST(c.text AS DECIMAL(10,2)) IS NULL)
"""

# Typing and rejection rules in SQL: the header gives each ledger name's
# 1-based position; cells beyond a row's length are blank.
_TYPED_BASE = """
rows AS (SELECT DISTINCT ON (path, sheet, row_pos) * FROM sheet_cells),
head AS (
  SELECT path, list_transform(cells, lambda x: coalesce(x.text, '')) AS names
  FROM rows WHERE sheet_pos = 0 AND row_pos = 0),
layout AS (
  SELECT path, names, len(names) AS width,
         (list_contains(names, 'Tarikh') AND list_contains(names, 'Keterangan')
          AND list_contains(names, 'Kategori') AND list_contains(names, 'Akaun')
          AND list_contains(names, 'Wang') AND list_contains(names, 'Jumlah')
          AND NOT list_contains(names, '') AND len(list_distinct(names)) = len(names)) AS header_ok,
         list_position(names, 'Tarikh') AS p_t, list_position(names, 'Keterangan') AS p_k,
         list_position(names, 'Kategori') AS p_c, list_position(names, 'Akaun') AS p_a,
         list_position(names, 'Wang') AS p_w, list_position(names, 'Jumlah') AS p_j
  FROM head),
data AS (
  SELECT r.path, r.sheet, r.sheet_pos, r.row_pos, r.date1904, r.cells, l.*,
         CASE WHEN len(r.cells) >= l.p_t THEN r.cells[l.p_t] END AS ct,
         CASE WHEN len(r.cells) >= l.p_k THEN r.cells[l.p_k] END AS ck,
         CASE WHEN len(r.cells) >= l.p_c THEN r.cells[l.p_c] END AS cc,
         CASE WHEN len(r.cells) >= l.p_a THEN r.cells[l.p_a] END AS ca,
         CASE WHEN len(r.cells) >= l.p_w THEN r.cells[l.p_w] END AS cw,
         CASE WHEN len(r.cells) >= l.p_j THEN r.cells[l.p_j] END AS cj
  FROM rows r LEFT JOIN layout l USING (path)
  WHERE r.row_pos > 0),
flags AS (
  SELECT *,
         ct IS NOT NULL AND ct.kind NOT IN ('datetime', 'other') AS bad_date,
         cj IS NOT NULL AND (cj.kind IN ('string', 'bool', 'datetime', 'duration')
           OR (cj.kind IN ('int', 'float') AND TRY_CAST(cj.text AS DECIMAL(10,2)) IS NULL)) AS bad_amount
  FROM data),
paths AS (SELECT DISTINCT path FROM rows),
status AS (
  SELECT p.path,
         coalesce(l.header_ok, false) AS header_ok,
         (SELECT min({'sp': f.sheet_pos, 'rp': f.row_pos, 'sh': f.sheet}) FROM flags f WHERE f.path = p.path AND f.bad_date) AS first_bad_date,
         (SELECT min({'sp': f.sheet_pos, 'rp': f.row_pos, 'sh': f.sheet}) FROM flags f WHERE f.path = p.path AND f.bad_amount) AS first_bad_amount
  FROM paths p LEFT JOIN layout l USING (path)),
rejects AS (
  SELECT path,
         CASE WHEN NOT header_ok THEN 'bad_header'
              WHEN first_bad_date IS NOT NULL THEN 'bad_date'
              WHEN first_bad_amount IS NOT NULL THEN 'bad_amount' END AS reason,
         CASE WHEN header_ok THEN coalesce(first_bad_date, first_bad_amount) END AS loc
  FROM status
  WHERE NOT header_ok OR first_bad_date IS NOT NULL OR first_bad_amount IS NOT NULL),
typed AS (
  SELECT path, sheet, row_pos, width, cells,
         CASE WHEN ct.kind = 'datetime' THEN DATE '1970-01-01'
              + CAST(floor(ct.num) - CASE WHEN date1904 THEN 24107 ELSE 25569 END AS INTEGER) END AS Tarikh,
         CASE WHEN ck.kind <> 'other' THEN ck.text END AS Keterangan,
         CASE WHEN cc.kind <> 'other' THEN cc.text END AS Kategori,
         CASE WHEN ca.kind <> 'other' THEN ca.text END AS Akaun,
         CASE WHEN cw.kind <> 'other' THEN cw.text END AS Wang,
         CASE WHEN cj.kind IN ('int', 'float') THEN TRY_CAST(cj.text AS DECIMAL(10,2)) END AS Jumlah
  FROM flags WHERE path NOT IN (SELECT path FROM rejects)),
complete AS (
  SELECT * FROM typed
  WHERE len(cells) >= width
    AND len(list_filter(cells[1:width], lambda x: x.kind = 'other')) = 0
    AND Tarikh IS NOT NULL AND Keterangan IS NOT NULL AND Kategori IS NOT NULL
    AND Akaun IS NOT NULL AND Wang IS NOT NULL AND Jumlah IS NOT NULL)
"""

TYPED_ROWS_SQL = f"""
WITH {_TYPED_BASE}
SELECT path, sheet, row_pos, Tarikh, Keterangan, Kategori, Akaun, Wang, Jumlah FROM typed
"""

DROP_INCOMPLETE_SQL = f"""
WITH {_TYPED_BASE}
SELECT path, sheet, row_pos, Tarikh, Keterangan, Kategori, Akaun, Wang, Jumlah FROM complete
"""

COMBINE_DECODED_SHEETS_SQL = f"""
WITH {_TYPED_BASE}
SELECT path, Tarikh, Keterangan, Kategori, Akaun, Wang, Jumlah FROM complete
"""

DECODED_REJECTS_SQL = f"""
WITH {_TYPED_BASE}
SELECT path, reason, loc.sh AS sheet, loc.rp AS row_pos FROM rejects
"""

UNION_SHEETS_SQL = """
WITH rows AS (SELECT DISTINCT ON (path, sheet, row_pos) * FROM sheet_cells),
request(req_pos, sheet) AS (VALUES (0, 'Jan'), (1, 'Feb'), (2, 'Feb')),
complete_paths AS (
  SELECT path FROM rows WHERE sheet IN ('Jan', 'Feb')
  GROUP BY path HAVING count(DISTINCT sheet) = 2)
SELECT r.path, q.req_pos, r.row_pos, r.cells
FROM rows r JOIN request q USING (sheet)
WHERE r.path IN (SELECT path FROM complete_paths) AND (r.row_pos > 0 OR q.req_pos = 0)
"""
