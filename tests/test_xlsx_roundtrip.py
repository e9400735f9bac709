"""Exact round trip through the workbook reader: random rows written as XML read back cell for cell."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkledger.sources.xlsx import GAP, Workbook
from tests.workbook_builder import workbook_bytes

# XML 1.0 cannot carry most control characters; everything else may appear.
text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="￾￿") | st.sampled_from(" \t\n"),
    max_size=12,
)
number = st.floats(allow_nan=False, allow_infinity=False, width=64, min_value=-1e12, max_value=1e12)

value = st.one_of(
    text.map(lambda t: ("text", t)),
    number.map(lambda x: ("num", x)),
    st.booleans().map(lambda b: ("bool", b)),
    st.sampled_from(["#N/A", "#DIV/0!", "#VALUE!"]).map(lambda e: ("error", e)),
    st.integers(1, 60000).map(lambda d: ("date", d)),
    st.floats(0, 100, allow_nan=False).map(lambda d: ("duration", d)),
    st.just(("blank", None)),
)


def _written(v):
    kind, x = v
    if kind == "text":
        return x
    if kind == "num":
        return x
    if kind == "bool":
        return x
    if kind == "error":
        return ("error", x)
    if kind == "date":
        return ("date", x)
    if kind == "duration":
        return ("duration", repr(x))
    return None


def _expected(v):
    kind, x = v
    if kind == "text":
        return ("string", None, x)
    if kind == "num":
        return ("float", float(repr(x)), repr(x))
    if kind == "bool":
        return ("bool", float(x), str(int(x)))
    if kind == "error":
        return ("other", None, x)
    if kind == "date":
        return ("datetime", float(x), str(x))
    if kind == "duration":
        return ("duration", x, repr(x))
    return GAP


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(value, min_size=1, max_size=6), min_size=1, max_size=8))
def test_rows_round_trip(rows):
    book = Workbook(workbook_bytes({"Jan": [[_written(v) for v in r] for r in rows]}))
    got = list(book.rows("Jan"))
    expected = []
    for r in rows:
        cells = [_expected(v) for v in r]
        while cells and cells[-1] == GAP:
            cells.pop()
        expected.append(cells)
    while expected and not expected[-1]:
        expected.pop()
    while expected and not expected[0]:
        expected.pop(0)
    # columns count from the first column holding a cell anywhere in the sheet
    first = min((next(i for i, c in enumerate(r) if c != GAP) for r in expected if r), default=0)
    assert got == [r[first:] for r in expected]
