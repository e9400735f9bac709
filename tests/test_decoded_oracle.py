"""Jobs over decoded workbook rows equal their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from sparkledger.plans import decoded as plans
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (plans.money_round, plans.MONEY_ROUND_SQL),
    (plans.money_truncate, plans.MONEY_TRUNCATE_SQL),
    (plans.serial_date, plans.SERIAL_DATE_SQL),
    (plans.serial_date_nearest, plans.SERIAL_DATE_NEAREST_SQL),
    (plans.serial_duration, plans.SERIAL_DURATION_SQL),
    (plans.serial_duration_ms, plans.SERIAL_DURATION_MS_SQL),
    (plans.cell_kinds, plans.CELL_KINDS_SQL),
    (plans.amount_overflow_cells, plans.AMOUNT_OVERFLOW_CELLS_SQL),
    (plans.typed_rows, plans.TYPED_ROWS_SQL),
    (plans.drop_incomplete, plans.DROP_INCOMPLETE_SQL),
    (plans.decoded_rejects, plans.DECODED_REJECTS_SQL),
    (plans.combine_decoded_sheets, plans.COMBINE_DECODED_SHEETS_SQL),
    (plans.union_sheets, plans.UNION_SHEETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_decoded_job_matches_sql(spark, data_dir, job, sql, folder):
    path = data_dir.replace("sf0.01", folder)
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), sql))
