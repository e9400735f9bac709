"""Read the cells of one .xlsx workbook, for use inside Spark tasks.

An .xlsx file is a zip of XML parts.  This helper reads only what the
ledger needs: the sheet list (in workbook order), the date system, shared
strings, number formats (which are all that tell a date or a duration from a
plain number) and the cells of the sheets asked for, streaming each sheet's
XML.  Spark calls it once per workbook from :mod:`sparkledger.sources.workbooks`.

A cell comes out as ``(kind, num, text)``:

* shared, inline or rich text (runs joined) and cached formula text: ``string``;
* a boolean: ``bool`` with ``num`` 0 or 1;
* an error value such as ``#N/A``: ``other`` with the code as ``text``;
* a number: ``datetime`` under a date or time format, ``duration`` under an
  elapsed-time format such as ``[h]:mm:ss``, else ``float``; ``num`` is the
  value (a formula's cached value) and ``text`` the stored literal.

Rows start at the first row holding a cell and columns at the first column
holding one (column A in almost every sheet); each row lists its cells by
column up to its last cell, a gap being ``("other", None, None)``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree import ElementTree as ET

Cell = tuple[str, "float | None", "str | None"]
GAP: Cell = ("other", None, None)

# Built-in number format ids (ECMA-376 part 1, 18.8.30) that show dates or
# times of day, and the one that shows elapsed time ([h]:mm:ss).
BUILTIN_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)])
BUILTIN_DURATION_FORMATS = frozenset([46])

_QUOTED = re.compile(r'"[^"]*"|\\.|_.|\*.')
_ELAPSED = re.compile(r"\[(h+|m+|s+)\]", re.IGNORECASE)
_BRACKETS = re.compile(r"\[[^\]]*\]")
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)


class NotAWorkbook(Exception):
    """The bytes are not a readable .xlsx workbook."""


# What a damaged, encrypted or foreign file can raise while its zip and XML
# parts are read (unsupported compression raises NotImplementedError,
# encrypted members RuntimeError).
READ_ERRORS = (
    zipfile.BadZipFile,
    KeyError,
    ET.ParseError,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    IndexError,
    RuntimeError,
    NotImplementedError,
)


def format_kind(code: str) -> str:
    """``datetime``, ``duration`` or ``float`` for a custom number format code."""
    section = code.split(";")[0]
    section = _QUOTED.sub("", section)
    if _ELAPSED.search(section):
        return "duration"
    section = _BRACKETS.sub("", section)
    if section.lower() == "general":
        return "float"
    return "datetime" if _DATE_TOKENS.search(section) else "float"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` runs of a string item, phonetic runs left out."""
    parts: list[str] = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


@dataclass
class SheetInfo:
    name: str
    part: str | None


class Workbook:
    """An opened workbook: its sheets, date system and cell reader."""

    def __init__(self, content: bytes):
        try:
            self._open(content)
        except READ_ERRORS as e:
            raise NotAWorkbook(str(e)) from e

    def _open(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._names = set(self._zip.namelist())
        wb_part = self._main_part()
        root = self._xml(wb_part)
        if _local(root.tag) != "workbook":
            raise NotAWorkbook(f"{wb_part} is not a workbook part")
        base = posixpath.dirname(wb_part)
        rels = self._relationships(posixpath.join(base, "_rels", posixpath.basename(wb_part) + ".rels"), base)
        self.date1904 = False
        self.sheets: list[SheetInfo] = []
        for elem in root.iter():
            name = _local(elem.tag)
            if name == "workbookPr":
                self.date1904 = elem.get("date1904", "0").lower() in ("1", "true")
            elif name == "sheet":
                rid = next((v for k, v in elem.attrib.items() if _local(k) == "id"), None)
                self.sheets.append(SheetInfo(elem.get("name", ""), rels.get(rid)))
        self._shared = self._shared_strings(rels)
        self._styles = self._style_kinds(rels)

    # -- parts ---------------------------------------------------------------

    def _xml(self, part: str) -> ET.Element:
        with self._zip.open(part) as fh:
            return ET.parse(fh).getroot()

    def _main_part(self) -> str:
        if "_rels/.rels" in self._names:
            for rel in self._xml("_rels/.rels"):
                if rel.get("Type", "").endswith("/officeDocument"):
                    return rel.get("Target", "").lstrip("/")
        return "xl/workbook.xml"

    def _relationships(self, rels_part: str, base: str) -> dict[str, str]:
        out: dict[str, str] = {}
        if rels_part not in self._names:
            return out
        for rel in self._xml(rels_part):
            target = rel.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base, target))
            out[rel.get("Id", "")] = path
            out["type:" + rel.get("Type", "").rsplit("/", 1)[-1]] = path
        return out

    def _shared_strings(self, rels: dict[str, str]) -> list[str]:
        part = rels.get("type:sharedStrings")
        if not part or part not in self._names:
            return []
        strings: list[str] = []
        with self._zip.open(part) as fh:
            for _, elem in ET.iterparse(fh):
                if _local(elem.tag) == "si":
                    strings.append(_text_of(elem))
                    elem.clear()
        return strings

    def _style_kinds(self, rels: dict[str, str]) -> list[str]:
        part = rels.get("type:styles")
        if not part or part not in self._names:
            return []
        root = self._xml(part)
        custom: dict[int, str] = {}
        kinds: list[str] = []
        for elem in root.iter():
            if _local(elem.tag) == "numFmt":
                custom[int(elem.get("numFmtId", "0"))] = elem.get("formatCode", "")
        for elem in root:
            if _local(elem.tag) != "cellXfs":
                continue
            for xf in elem:
                fid = int(xf.get("numFmtId", "0"))
                if fid in custom:
                    kinds.append(format_kind(custom[fid]))
                elif fid in BUILTIN_DURATION_FORMATS:
                    kinds.append("duration")
                elif fid in BUILTIN_DATE_FORMATS:
                    kinds.append("datetime")
                else:
                    kinds.append("float")
        return kinds

    # -- cells ---------------------------------------------------------------

    def sheet_names(self) -> list[str]:
        return [s.name for s in self.sheets]

    def _sheet(self, name: str) -> SheetInfo | None:
        return next((s for s in self.sheets if s.name == name), None)

    def _cell(self, elem: ET.Element, ns: str) -> Cell | None:
        t = elem.get("t", "n")
        v = None
        inline = None
        for child in elem:
            tag = child.tag
            if tag == ns + "v":
                v = child.text or ""
            elif tag == ns + "is":
                inline = _text_of(child)
        if t == "inlineStr":
            return None if inline is None else ("string", None, inline)
        # A number, boolean or shared text saved without a value is a blank cell.
        if v is None or t != "str" and not v.strip():
            return None
        if t == "s":
            return ("string", None, self._shared[int(v)])
        if t == "str":
            return ("string", None, v)
        if t == "b":
            return ("bool", float(v), v)
        if t in ("e", "d"):
            return ("other", None, v)
        style = int(elem.get("s", "0"))
        kind = self._styles[style] if style < len(self._styles) else "float"
        return (kind, float(v), v)

    def _sheet_rows(self, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """(row number, {column: cell}) for every row holding a cell, streamed.

        Only the end of each ``<row>`` element is handled: its cells are read
        from the finished element, which is then cleared, so memory stays
        flat however long the sheet is.
        """
        row_no = -1
        with self._zip.open(part) as fh:
            ns = None
            for _, elem in ET.iterparse(fh):
                tag = elem.tag
                if ns is None:
                    ns = tag[: tag.index("}") + 1] if tag.startswith("{") else ""
                    row_tag, cell_tag, data_tag = ns + "row", ns + "c", ns + "sheetData"
                if tag != row_tag:
                    if tag == data_tag:
                        elem.clear()
                    continue
                r = elem.get("r")
                row_no = int(r) - 1 if r and r.isdigit() else row_no + 1
                cells: dict[int, Cell] = {}
                next_col = 0
                for c in elem:
                    if c.tag != cell_tag:
                        continue
                    ref = c.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    cell = self._cell(c, ns)
                    if cell is not None:
                        cells[col] = cell
                elem.clear()
                if cells:
                    yield row_no, cells

    def rows(self, name: str) -> Iterator[list[Cell]]:
        """Rows of a sheet, gaps filled; raises KeyError if the sheet is absent.

        Rows count from the first row holding a cell and columns from the
        first column holding one (column A for almost every sheet), so a table
        placed lower or further right reads the same.  Finding that column
        takes a second pass only when the first row does not start in A.
        """
        info = self._sheet(name)
        if info is None:
            raise KeyError(name)
        if info.part is None or info.part not in self._names:
            raise NotAWorkbook(f"sheet {name!r} has no part")
        try:
            first_col = None
            last_row = -1
            for row_no, cells in self._sheet_rows(info.part):
                if first_col is None:
                    first_col = min(cells)
                    if first_col > 0:
                        first_col = min(min(c) for _, c in self._sheet_rows(info.part))
                else:
                    for _ in range(last_row + 1, row_no):
                        yield []
                yield [cells.get(i, GAP) for i in range(first_col, max(cells) + 1)]
                last_row = row_no
        except READ_ERRORS as e:
            raise NotAWorkbook(f"sheet {name!r}: {e}") from e

    def row_count(self, name: str) -> int:
        return sum(1 for _ in self.rows(name))
