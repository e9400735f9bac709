"""Column roles, names and types of the ledger table.

The ledger keeps one transaction per row.  Its column names are Malay:
Tarikh (date), Keterangan (details), Kategori (category), Akaun (account),
Wang (currency) and Jumlah (amount).  Every report binds roles to columns
through :class:`LedgerColumns`, so a ledger with other names works too.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The twelve month sheets of a ledger workbook, in calendar order (Malay month
# abbreviations); the default list of sheets to combine.
MONTH_SHEETS = ("Jan", "Feb", "Mac", "Apr", "Mei", "Jun", "Jul", "Ogo", "Sep", "Okt", "Nov", "Dis")

# Category that marks a transfer between two accounts.
TRANSFER_CATEGORY = "Pertukaran"

# Money is an exact decimal with two places; sums widen to 20 digits.
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_TYPE_NAME = "decimal(10,2)"
MONEY_SUM_TYPE_NAME = "decimal(20,2)"

# A money value must stay below this size to fit decimal(10,2).
MONEY_LIMIT = 100_000_000


@dataclass(frozen=True)
class LedgerColumns:
    """Binds each ledger role to a column name."""

    date: str = "Tarikh"
    details: str = "Keterangan"
    category: str = "Kategori"
    account: str = "Akaun"
    currency: str = "Wang"
    amount: str = "Jumlah"

    def names(self) -> tuple[str, ...]:
        return tuple(getattr(self, f.name) for f in fields(self))

    def require(self, df: DataFrame, *roles: str) -> None:
        """Raise ValueError before any job runs if a role's column is missing."""
        present = set(df.columns)
        missing = [getattr(self, r) for r in roles if getattr(self, r) not in present]
        if missing:
            raise ValueError(f"ledger is missing column(s) {missing}; it has {df.columns}")


DEFAULT_COLUMNS = LedgerColumns()

# Header names a workbook's first row must hold, in ledger order.
LEDGER_NAMES = DEFAULT_COLUMNS.names()

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("Tarikh", T.DateType()),
        T.StructField("Keterangan", T.StringType()),
        T.StructField("Kategori", T.StringType()),
        T.StructField("Akaun", T.StringType()),
        T.StructField("Wang", T.StringType()),
        T.StructField("Jumlah", MONEY),
    ]
)

# Decoded workbook rows: one row per sheet row, its cells in column order.
CELL_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("date1904", T.BooleanType()),
        T.StructField("cells", T.ArrayType(CELL_TYPE)),
    ]
)


def declared_type(name: str) -> str:
    """The column type a workbook header name declares: exact, case-sensitive."""
    if name == DEFAULT_COLUMNS.date:
        return "date"
    if name == DEFAULT_COLUMNS.amount:
        return MONEY_TYPE_NAME
    return "string"


def schema_from_header(names: list[str]) -> T.StructType:
    """The ledger schema a workbook header declares, in header order.

    Raises ValueError for a blank or repeated name, which no table can hold.
    """
    if any(n == "" for n in names):
        raise ValueError(f"header has a blank name: {names}")
    if len(set(names)) != len(names):
        raise ValueError(f"header repeats a name: {names}")
    types = {"date": T.DateType(), MONEY_TYPE_NAME: MONEY, "string": T.StringType()}
    return T.StructType([T.StructField(n, types[declared_type(n)]) for n in names])
