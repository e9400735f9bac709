"""Random messy decoded rows: the DataFrame ingest equals the SQL statement of the same rules."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkledger.operators import ingest
from sparkledger.plans import decoded as plans
from sparkledger.schema import SHEET_ROWS_SCHEMA
from sparkledger.session import fresh_work_dir
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

NAMES = ["Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah", "Nota", "tarikh", ""]

cells = st.one_of(
    st.tuples(st.just("datetime"), st.floats(0, 60000, allow_nan=False), st.just(None)),
    st.tuples(st.just("float"), st.sampled_from([1.5, -19.99, 99999999.99, 100000000.0, 0.005]), st.just(None)),
    st.tuples(st.just("int"), st.sampled_from([0.0, -22.0, 7.0]), st.just(None)),
    st.tuples(st.just("string"), st.just(None), st.sampled_from(["", " a ", "MYR", "12.50"])),
    st.tuples(st.just("bool"), st.sampled_from([0.0, 1.0]), st.just(None)),
    st.tuples(st.just("duration"), st.just(1.5), st.just(None)),
    st.tuples(st.just("other"), st.just(None), st.sampled_from([None, "#N/A"])),
)


def _cell(c):
    kind, num, text = c
    if kind in ("datetime", "float", "int", "bool", "duration"):
        text = repr(num) if kind != "int" else str(int(num))
    return (kind, num, text)


header = st.one_of(
    st.just(NAMES[:6]),
    st.just(NAMES[:7]),
    st.permutations(NAMES[:6]).map(list),
    st.lists(st.sampled_from(NAMES), min_size=2, max_size=7),
)

workbook = st.tuples(
    st.booleans(),
    header,
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(cells.map(_cell), min_size=0, max_size=8), st.booleans()),
        max_size=6,
    ),
)


def _rows(books):
    out = []
    for w, (date1904, names, data) in enumerate(books):
        path = f"file:/w/{w}.xlsx"
        out.append((path, "Jan", 0, 0, date1904, [("string", None, n) for n in names]))
        for i, (sheet_pos, row, copy) in enumerate(data, start=1):
            sheet = ["Jan", "Feb", "Mac"][sheet_pos]
            r = (path, sheet, sheet_pos, i, date1904, row)
            out.extend([r, r] if copy else [r])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(workbook, min_size=1, max_size=4))
def test_ingest_matches_sql_on_random_rows(spark, books):
    path = fresh_work_dir(spark, "random-cells")
    spark.createDataFrame(_rows(books), SHEET_ROWS_SCHEMA).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sheet_cells AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')")
    result = ingest.ingest_rows(spark.read.parquet(path))
    keep = ["path", "sheet", "row_pos", "Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah"]
    assert_same_rows(rows_of_spark(result.typed.select(*keep)), rows_of_sql(con, plans.TYPED_ROWS_SQL))
    assert_same_rows(rows_of_spark(result.complete.select(*keep)), rows_of_sql(con, plans.DROP_INCOMPLETE_SQL))
    assert_same_rows(rows_of_spark(result.rejects), rows_of_sql(con, plans.DECODED_REJECTS_SQL))
