"""Hand-written .xlsx workbooks for tests.

The XML is written out literally (not produced by a spreadsheet library), so
the reader is tested against the file format, not against our own writer.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles: 0 general, 1 date (built-in 14), 2 custom dd/mm/yyyy, 3 date-time
# (built-in 22), 4 "0.00", 5 elapsed [h]:mm:ss.
STYLES = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="{MAIN_NS}"><numFmts count="2"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[h]:mm:ss"/></numFmts>
<cellXfs count="6"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/><xf numFmtId="2" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>"""


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, value) -> str:
    """A cell from a Python value or a raw ``("xml", text)`` pair.

    str -> inline string; bool -> boolean; float/int -> number (general);
    ("date", serial) -> date style; ("datetime", serial); ("duration", days);
    ("money", x) -> "0.00" style; ("error", code); ("formula", f, cached);
    ("shared", index); ("rich", [runs]); ("xml", inner-with-attributes).
    """
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    tag, *rest = value
    if tag == "date":
        return f'<c r="{ref}" s="2"><v>{rest[0]}</v></c>'
    if tag == "builtin_date":
        return f'<c r="{ref}" s="1"><v>{rest[0]}</v></c>'
    if tag == "datetime":
        return f'<c r="{ref}" s="3"><v>{rest[0]}</v></c>'
    if tag == "duration":
        return f'<c r="{ref}" s="5"><v>{rest[0]}</v></c>'
    if tag == "money":
        return f'<c r="{ref}" s="4"><v>{rest[0]}</v></c>'
    if tag == "error":
        return f'<c r="{ref}" t="e"><v>{escape(rest[0])}</v></c>'
    if tag == "formula":
        return f'<c r="{ref}"><f>{escape(rest[0])}</f><v>{rest[1]}</v></c>'
    if tag == "shared":
        return f'<c r="{ref}" t="s"><v>{rest[0]}</v></c>'
    if tag == "rich":
        runs = "".join(f"<r><rPr><b/></rPr><t xml:space=\"preserve\">{escape(t)}</t></r>" for t in rest[0])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if tag == "styled_blank":
        return f'<c r="{ref}" s="4"/>'
    raise ValueError(tag)


def sheet_xml(rows: list[list], first_row: int = 1) -> str:
    out = []
    for r, row in enumerate(rows, start=first_row):
        if row is None:
            continue
        cells = "".join(cell_xml(f"{col_name(c)}{r}", v) for c, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook_bytes(sheets: dict[str, list[list]], date1904: bool = False, shared: list[str] | None = None) -> bytes:
    """A workbook whose sheets appear in the given order; sheet parts are numbered in reverse."""
    names = list(sheets)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0"?><Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
            f'Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        sheet_elems = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rIdS{i}"/>' for i, n in enumerate(names)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0"?><workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}">{pr}<sheets>{sheet_elems}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rIdS{i}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{len(names) - i}.xml"/>'
            for i in range(len(names))
        )
        rels += f'<Relationship Id="rIdT" Type="{REL_NS}/styles" Target="styles.xml"/>'
        if shared is not None:
            rels += f'<Relationship Id="rIdU" Type="{REL_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            items = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN_NS}">{items}</sst>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{len(names) - i}.xml", sheet_xml(sheets[n]))
    return buf.getvalue()
