"""Distributed reading of a folder of ledger workbooks.

Input is a binary file listing: ``path``, ``modificationTime``, ``length``,
``content``, as ``spark.read.format("binaryFile")`` returns it (optionally
holding several saved versions of one path).  Only files named ``.xlsx``
(exact, case-sensitive) are read, each at its newest version.

Decoding runs in Python inside Spark tasks, one workbook at a time, through
``mapInArrow``: Spark partitions the files, each task streams its
workbooks' XML and emits Arrow batches of bounded size.  The output is the
decoded-row table of :data:`sparkledger.schema.SHEET_ROWS_SCHEMA` plus an
``issue`` column for workbooks that cannot be combined as a whole
(``not_a_workbook``, ``missing_sheet``, ``empty_first_sheet``).  Everything
after decoding is DataFrame code in :mod:`sparkledger.operators.ingest`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.schema import DEFAULT_COLUMNS, MONTH_SHEETS, SHEET_ROWS_SCHEMA, declared_type
from sparkledger.session import ship_to_workers
from sparkledger.sources import xlsx
from sparkledger.sources.xlsx import NotAWorkbook, Workbook

WORKBOOK_SUFFIX = ".xlsx"

# Workbook-level problems, in the order a reject reason is chosen.
ISSUES = ("not_a_workbook", "missing_sheet", "empty_first_sheet")

DECODED_SCHEMA = T.StructType(list(SHEET_ROWS_SCHEMA.fields) + [T.StructField("issue", T.StringType())])

SHEET_LIST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("date1904", T.BooleanType()),
    ]
)

# Rows per Arrow batch a decoding task emits.
BATCH_ROWS = 4096

# Bits in one row of the set of newest versions, and in the whole set at most (32 MB).
BITMAP_BITS = 32_768
MAX_FILTER_BITS = 1 << 28

# Bytes of workbook content one decoding task takes on.
TASK_BYTES = 32 * 1024 * 1024


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder tree of workbooks as a binary file table (lazily; content read on use)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{WORKBOOK_SUFFIX}")
        .load(folder)
    )


# Columns of a binary file listing, as the binaryFile source gives them.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def workbook_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Workbook file versions as they are saved into a folder tree, as a stream."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{WORKBOOK_SUFFIX}")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def workbook_versions(files: DataFrame) -> DataFrame:
    """Per ``.xlsx`` path: its newest ``modificationTime`` and ``length`` and how many versions exist.

    Only the metadata columns are read, never the file contents.
    """
    xlsx_files = files.filter(F.col("path").endswith(WORKBOOK_SUFFIX))
    return xlsx_files.groupBy("path").agg(
        F.max("modificationTime").alias("modificationTime"),
        F.max_by("length", "modificationTime").alias("length"),
        F.count(F.lit(1)).alias("versions"),
    )


def decode_partitions(files: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """How many decoding tasks the workbooks in ``files`` need.

    The total comes from the ``length`` column alone (a metadata-only job), so
    a handful of large workbooks still spread over every core and a huge
    folder gets tasks of about ``task_bytes`` each.
    """
    spark = files.sparkSession
    size = F.col("length") if "length" in files.columns else F.octet_length("content")
    total = files.agg(F.sum(size)).first()[0] or 0
    wanted = -(-int(total) // task_bytes)
    return max(spark.sparkContext.defaultParallelism, wanted)


def spread_workbooks(files: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Hash-partition workbooks by path into :func:`decode_partitions` tasks."""
    return files.repartition(decode_partitions(files, task_bytes), "path")


def newest_version_bits(versions: DataFrame, bits: int) -> DataFrame:
    """A set of the newest ``path`` and ``modificationTime`` pairs as ``bits`` hashed bits, in rows of :data:`BITMAP_BITS`.

    Its size depends on ``bits`` alone.
    """
    newest = versions.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    place = newest.select(_bit_place(bits).alias("place"))
    block = F.floor(F.col("place") / BITMAP_BITS).cast("int")
    inside = F.call_function("bitmap_construct_agg", F.col("place") % BITMAP_BITS)
    return place.groupBy(block.alias("_block")).agg(inside.alias("_bits"))


def _bit_place(bits: int) -> Column:
    return F.pmod(F.xxhash64("path", "modificationTime"), F.lit(bits))


def without_old_versions(files: DataFrame, n_versions: int) -> DataFrame:
    """``files`` without nearly all versions that a newer one replaces.

    Every task has the newest versions as hashed bits, at most
    :data:`MAX_FILTER_BITS` of them, so old contents are dropped where they are read.
    A few old versions share a bit with a newest one and stay.
    """
    bits = min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (32 * n_versions).bit_length()))
    place = _bit_place(bits)
    marked = files.withColumn("_block", F.floor(place / BITMAP_BITS).cast("int"))
    found = marked.join(F.broadcast(newest_version_bits(files.select("path", "modificationTime"), bits)), "_block")
    at = (place % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.filter(F.getbit(byte, at % 8) == 1).select(files.columns)


def newest_versions(files: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The newest version of every ``.xlsx`` path, with its content, spread for decoding.

    The newest time per path is computed from metadata alone.  Old versions
    are dropped first, so that only contents worth decoding are shuffled, and
    those once: contents and newest times are both hash-partitioned by
    path into enough tasks for the total size, and joined there with a
    shuffle-hash join (the small side hashed, the contents streamed, nothing
    sorted).  Decoding then runs on this partitioning.
    """
    xlsx_files = files.filter(F.col("path").endswith(WORKBOOK_SUFFIX))
    parts, n_versions = decode_partitions(xlsx_files, task_bytes), xlsx_files.select("path").count()
    newest = xlsx_files.groupBy("path").agg(F.max("modificationTime").alias("_newest"))
    contents = without_old_versions(xlsx_files, n_versions).repartition(parts, "path")
    keys = newest.repartition(parts, "path").hint("shuffle_hash")
    return (
        contents.join(keys, "path")
        .filter(F.col("modificationTime") == F.col("_newest"))
        .drop("_newest")
    )


def _decode_one(path: str, content: bytes | None, sheets: Sequence[str], sheet_rows: int | None = None) -> Iterator[tuple]:
    """Decoded rows and issues of one workbook, streamed.

    A workbook that turns out unreadable part-way ends with a
    ``not_a_workbook`` issue; :func:`decoded_rows` then drops the rows it
    already gave, so no workbook is ever held whole in memory.
    """
    try:
        if content is None:
            raise NotAWorkbook("no content")
        book = Workbook(content)
        present = set(book.sheet_names())
        missing = next((s for s in sheets if s not in present), None)
        if missing is not None:
            yield (path, missing, None, None, book.date1904, None, "missing_sheet")
        for pos, name in enumerate(sheets):
            if name not in present:
                continue
            n = 0
            for n, cells in enumerate(islice(book.rows(name), sheet_rows), start=1):
                yield (path, name, pos, n - 1, book.date1904, cells, None)
            if pos == 0 and n == 0:
                yield (path, None, None, None, book.date1904, None, "empty_first_sheet")
    except NotAWorkbook:
        yield (path, None, None, None, None, None, "not_a_workbook")


def _cells_array(all_cells: list) -> pa.Array:
    """The ``cells`` column from per-row cell lists, built from flat columns and offsets."""
    offsets = [0]
    kinds: list = []
    nums: list = []
    texts: list = []
    valid = []
    for cells in all_cells:
        valid.append(cells is not None)
        for kind, num, text in cells or ():
            kinds.append(kind)
            nums.append(num)
            texts.append(text)
        offsets.append(len(kinds))
    values = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(nums, pa.float64()), pa.array(texts, pa.string())],
        names=["kind", "num", "text"],
    )
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
    arrays = []
    for i, field in enumerate(schema):
        if field.name == "cells":
            arrays.append(_cells_array(list(cols[i])))
        else:
            arrays.append(pa.array(cols[i], type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def decode_workbooks(
    files: DataFrame, sheets: Sequence[str] = MONTH_SHEETS, spread: bool = False, sheet_rows: int | None = None
) -> DataFrame:
    """Decode the requested sheets of every workbook in ``files`` (``path``, ``content``).

    ``sheet_pos`` is the sheet's place in ``sheets``; a sheet named twice is
    decoded once and its rows are placed twice.  Workbook issues come as rows with ``issue`` set.
    :func:`newest_versions` already spreads workbooks over tasks by size;
    for another listing pass ``spread=True`` (:func:`spread_workbooks`).
    ``sheet_rows`` stops reading each sheet after so many rows, for callers
    that only need its header.
    """
    if spread:
        files = spread_workbooks(files)
    places = {name: [k for k, s in enumerate(sheets) if s == name] for name in sheets}
    sheets = list(places)
    ship_to_workers(xlsx, sys.modules[__name__])
    arrow_schema = pa.schema(
        [
            pa.field("path", pa.string()),
            pa.field("sheet", pa.string()),
            pa.field("sheet_pos", pa.int32()),
            pa.field("row_pos", pa.int64()),
            pa.field("date1904", pa.bool_()),
            pa.field(
                "cells",
                pa.list_(pa.struct([("kind", pa.string()), ("num", pa.float64()), ("text", pa.string())])),
            ),
            pa.field("issue", pa.string()),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        for batch in batches:
            paths = batch.column("path")
            contents = batch.column("content")
            for i in range(batch.num_rows):
                for row in _decode_one(paths[i].as_py(), contents[i].as_py(), sheets, sheet_rows):
                    pending.append(row)
                    if len(pending) >= BATCH_ROWS:
                        yield _to_batch(pending, arrow_schema)
                        pending = []
        if pending:
            yield _to_batch(pending, arrow_schema)

    decoded = files.select("path", "content").mapInArrow(decode, DECODED_SCHEMA)
    if all(at == [k] for k, at in enumerate(places.values())):
        return decoded
    every = F.create_map(*(x for name, at in places.items() for x in (F.lit(name), F.array(*map(F.lit, at)))))
    placed = F.when(F.col("sheet_pos").isNotNull(), every[F.col("sheet")])
    return decoded.withColumn("sheet_pos", F.explode_outer(placed)).select(DECODED_SCHEMA.names)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The sheet rows of a :func:`decode_workbooks` result, unreadable workbooks left out.

    A workbook found unreadable part-way may have given rows before its
    ``not_a_workbook`` issue; the anti-join with those (few) paths drops them.
    """
    unreadable = decoded.filter(F.col("issue") == "not_a_workbook").select("path")
    rows = decoded.filter(F.col("issue").isNull()).drop("issue")
    return rows.join(unreadable, "path", "left_anti")


def workbook_issues(decoded: DataFrame) -> DataFrame:
    """``path, reason, sheet`` for workbooks that are unreadable, miss a sheet or start empty."""
    return decoded.filter(F.col("issue").isNotNull()).select("path", F.col("issue").alias("reason"), "sheet")


def list_sheets(files: DataFrame) -> DataFrame:
    """Every sheet of every readable workbook in workbook order, with its row count."""
    ship_to_workers(xlsx, sys.modules[__name__])

    def sheets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[dict] = []
            paths = batch.column("path")
            contents = batch.column("content")
            for i in range(batch.num_rows):
                path = paths[i].as_py()
                try:
                    wb = Workbook(contents[i].as_py() or b"")
                    listed = [
                        {"path": path, "position": pos, "name": name, "rows": wb.row_count(name), "date1904": wb.date1904}
                        for pos, name in enumerate(wb.sheet_names())
                    ]
                except (NotAWorkbook, KeyError):
                    continue
                out.extend(listed)
            yield pa.RecordBatch.from_pylist(
                out,
                schema=pa.schema(
                    [("path", pa.string()), ("position", pa.int32()), ("name", pa.string()),
                     ("rows", pa.int64()), ("date1904", pa.bool_())]
                ),
            )

    return files.select("path", "content").mapInArrow(sheets_of, SHEET_LIST_SCHEMA)


def header_schema(decoded: DataFrame) -> DataFrame:
    """Per workbook and header cell: ``position``, ``name`` and the declared ``type``.

    The header is the first row of the first requested sheet; a blank cell is
    an empty name.  Only ``Tarikh`` (a date) and ``Jumlah`` (money) declare a
    type other than text, matched exactly.  A workbook damaged after its
    header still has one.
    """
    head = decoded.filter(F.col("issue").isNull() & (F.col("sheet_pos") == 0) & (F.col("row_pos") == 0))
    cells = head.select("path", F.posexplode("cells").alias("position", "cell"))
    name = F.coalesce(F.col("cell")["text"], F.lit(""))
    date, amount = DEFAULT_COLUMNS.date, DEFAULT_COLUMNS.amount
    type_expr = (
        F.when(name == date, F.lit(declared_type(date)))
        .when(name == amount, F.lit(declared_type(amount)))
        .otherwise(F.lit(declared_type("")))
    )
    return cells.select("path", F.col("position").cast("int").alias("position"), name.alias("name"), type_expr.alias("type"))
