"""The folder combine equals the SQL statement of the ingest rules over its decoded rows.

Workbooks are decoded once by Spark; DuckDB then applies the typing and
rejection rules in plain SQL to the decoded rows of workbooks with no
workbook-level issue, independently of the DataFrame code.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from sparkledger.operators.combine import combine_decoded
from sparkledger.plans import decoded as decoded_plans
from sparkledger.plans import workbooks as plans
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_combine_matches_sql_over_decoded_rows(spark, data_dir, folder):
    path = data_dir.replace("sf0.01", folder)
    staged = plans.stage_decoded(spark, plans.load_files(spark, path))
    combined = combine_decoded(staged.decoded)
    local = staged.folder.removeprefix("file:") + "/decoded"
    con = duckdb.connect()
    con.execute(
        f"""CREATE VIEW decoded AS SELECT * FROM read_parquet('{os.path.join(local, '*.parquet')}');
        CREATE VIEW sheet_cells AS
          SELECT path, sheet, sheet_pos, row_pos, date1904, cells FROM decoded
          WHERE issue IS NULL AND path NOT IN (SELECT path FROM decoded WHERE issue IS NOT NULL)"""
    )
    assert_same_rows(rows_of_spark(combined.ledger), rows_of_sql(con, decoded_plans.COMBINE_DECODED_SHEETS_SQL))
    expected_rejects = rows_of_sql(
        con,
        f"""SELECT path, reason, sheet FROM ({decoded_plans.DECODED_REJECTS_SQL})
            UNION ALL
            SELECT path, arg_min(issue, CASE issue WHEN 'not_a_workbook' THEN 1 WHEN 'missing_sheet' THEN 2 ELSE 3 END),
                   arg_min(sheet, CASE issue WHEN 'not_a_workbook' THEN 1 WHEN 'missing_sheet' THEN 2 ELSE 3 END)
            FROM decoded WHERE issue IS NOT NULL GROUP BY path""",
    )
    assert_same_rows(rows_of_spark(combined.rejects), expected_rejects)
