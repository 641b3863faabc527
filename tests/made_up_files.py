"""Builders for synthetic CSV files and XLSX workbooks used in tests."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML attributes and content of a worksheet cell, such as ``t="b"><v>1</v>``. Style 1 is a date format."""


def build_csv_bytes(
    rows,
    delimiter=";",
    encoding="utf-8",
    line_terminator="\r\n",
    quoting=csv.QUOTE_MINIMAL,
):
    buffer = io.StringIO(newline="")
    csv.writer(
        buffer, delimiter=delimiter, lineterminator=line_terminator, quoting=quoting
    ).writerows(rows)
    return buffer.getvalue().encode(encoding, "replace")


def _build_relationships_xml(relationships):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'


def _to_column_letters(col_index):
    return (_to_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def build_workbook_bytes(sheets, number_formats=(), is_1904=False):
    """Build an XLSX workbook from a mapping of sheet names to rows.

    Worksheet parts are numbered in reverse, so readers must rely on tab order.
    Custom `number_formats` are assigned style indices starting at 2.
    """
    shared_strings = {}

    def build_cell_xml(value, address):
        if not isinstance(value, RawCell):
            value = (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        return f'<c r="{address}" {value}</c>'

    def build_row_xml(cells, row_no):
        cell_elements = (
            build_cell_xml(value, f"{_to_column_letters(i)}{row_no}")
            for i, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    sheet_ids = {name: len(sheets) - index for index, name in enumerate(sheets)}
    parts = {}
    for name, rows in sheets.items():
        rows_xml = "".join(
            build_row_xml(cells, row_no) for row_no, cells in enumerate(rows, 1)
        )
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="tab{n}"/>'
        for name, n in sheet_ids.items()
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    relationships = [
        (f"tab{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    ]
    relationships += [
        (rel_type, rel_type, f"{rel_type}.xml")
        for rel_type in ("sharedStrings", "styles")
    ]
    format_codes = dict(enumerate(number_formats, 164))
    number_formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in format_codes.items()
    )
    cell_formats_xml = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 22, *format_codes))
    styles_xml = (
        f"<numFmts>{number_formats_xml}</numFmts><cellXfs>{cell_formats_xml}</cellXfs>"
    )
    workbook_xml = f'<workbookPr date1904="{is_1904:d}"/><sheets>{sheets_xml}</sheets>'
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{workbook_xml}</workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{shared_strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NAMESPACE}">{styles_xml}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
