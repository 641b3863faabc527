"""Reference implementation of format detection and parsing for a single file."""

import csv
import io
import re
import unicodedata
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.values import strip

csv.field_size_limit(1 << 30)


def kind(path):
    """Return the file type (csv, workbook or binary), or None if the extension is unsupported."""
    type_by_extension = {
        ".csv": "csv",
        ".xlsx": "workbook",
        ".xlsm": "workbook",
        ".xls": "binary",
        ".xlsb": "binary",
    }
    return next(
        (
            file_type
            for extension, file_type in type_by_extension.items()
            if path.lower().endswith(extension)
        ),
        None,
    )


def name(path):
    return path.split("/")[-1]


def stem(path):
    return name(path).rsplit(".", 1)[0]


def is_word_character(character):
    return unicodedata.category(character)[0] in "LN"


def table(path):
    folder = (["", *path.split("/")][-2] or stem(path)).lower()
    return "t_" + "".join(c if is_word_character(c) else "_" for c in folder)


def encoding(data):
    """Detect the text encoding and return (encoding, confidence)."""
    if data.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig", 1.0
    if data.isascii():
        return "cp1252", 0.6
    if data.decode(errors="replace").encode() == data:
        return "utf-8", 0.95
    n_control_bytes = sum(byte < 32 and byte not in b"\t\n\r" for byte in data)
    n_invalid_bytes = n_control_bytes + sum(
        byte in b"\x81\x8d\x8f\x90\x9d" for byte in data
    )
    if n_invalid_bytes * 50 <= len(data):
        return "cp1252", 1 - n_invalid_bytes / len(data)
    return "latin1", min(0.5, 1 - n_control_bytes / len(data))


def decode(data):
    detected_encoding = encoding(data)[0]
    return (
        data[3:].decode(errors="replace")
        if detected_encoding == "utf-8-sig"
        else data.decode(detected_encoding, "replace")
    )


def delimiter(text):
    """Detect the CSV delimiter and return (delimiter, confidence, n_columns)."""
    lines = [line for line in re.split("[\r\n]", text) if strip(line)][:20]
    best = (";", 0.0, min(len(lines), 1))
    for candidate in ";,\t|" if lines else "":
        column_counts = Counter(
            len(next(csv.reader([line], delimiter=candidate))) for line in lines
        )
        n_columns, n_lines = column_counts.most_common(1)[0]
        if n_columns > 1 and (n_lines / len(lines), n_columns) > best[1:]:
            best = (candidate, n_lines / len(lines), n_columns)
    return best


def csv_rows(data):
    """Parse CSV bytes into rows, header first. Return None if the file is unreadable."""
    text = decode(data)
    try:
        reader = csv.reader(
            io.StringIO(text, newline=""), delimiter=delimiter(text)[0], strict=True
        )
        rows = [row for row in reader if row]
    except csv.Error:
        return None
    return [
        [cell or None for cell in (row + [""] * len(rows[0]))[: len(rows[0])]]
        for row in rows
    ]


def _texts(node, tag):
    elements = [
        element
        for element in node.getElementsByTagName(tag)
        if element.parentNode.tagName != "rPh"
    ]
    return "".join(child.data for element in elements for child in element.childNodes)


def is_date_format(format_code):
    section = re.sub(r'"[^"]*"|\\.', "", format_code.lower()).split(";")[0]
    return not re.search(r"\[[hms]+]", section) and bool(
        re.search("[dmyhs]", re.sub(r"\[.*?]", "", section))
    )


def workbook_rows(data, sheet_name=None):
    """Parse a worksheet into rows, header first. Return None if the workbook is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        parts = {
            part: minidom.parseString(archive.read(part)) for part in archive.namelist()
        }
        sheets = parts["xl/workbook.xml"].getElementsByTagName("sheet")
    except (zipfile.BadZipFile, ExpatError, KeyError):
        return None

    def find_elements(part, tag):
        return parts[part].getElementsByTagName(tag) if part in parts else []

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_paths = [
        targets[sheet.getAttribute("r:id")]
        for sheet in sheets
        if sheet_name in (None, sheet.getAttribute("name"))
    ]
    shared_strings = [
        _texts(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        int(style.getAttribute("numFmtId"))
        for style in find_elements("xl/styles.xml", "xf")
    ]

    format_codes = {
        int(fmt.getAttribute("numFmtId")): fmt.getAttribute("formatCode")
        for fmt in find_elements("xl/styles.xml", "numFmt")
    }
    is_date_style = [
        (
            is_date_format(format_codes[format_id])
            if format_id in format_codes
            else 14 <= format_id <= 22
        )
        for format_id in format_ids
    ]
    date1904_flags = {
        element.getAttribute("date1904")
        for element in find_elements("xl/workbook.xml", "workbookPr")
    }
    epoch = (
        datetime(1904, 1, 1)
        if date1904_flags & {"1", "true"}
        else datetime(1899, 12, 30)
    )

    def get_cell_text(cell):
        cell_type = cell.getAttribute("t")
        raw_value = _texts(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type in ("inlineStr", "b", "e"):
            return {
                "inlineStr": _texts(cell, "t"),
                "b": str(raw_value == "1").lower(),
                "e": None,
            }[cell_type]
        if (
            raw_value
            and cell_type in ("", "n")
            and is_date_style[int(cell.getAttribute("s") or 0)]
        ):
            return str(epoch + timedelta(seconds=round(Decimal(raw_value) * 86400)))
        return raw_value

    def get_column_index(cell):
        letters = re.match("[A-Z]+", cell.getAttribute("r"))[0]
        return (
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            - 1
        )

    rows = [
        {
            get_column_index(cell): get_cell_text(cell)
            for cell in row.getElementsByTagName("c")
            if get_cell_text(cell)
        }
        for row in (find_elements(f"xl/{sheet_paths[0]}", "row") if sheet_paths else [])
    ]
    n_columns = max((max(row) + 1 for row in rows if row), default=0)
    return [[row.get(index) for index in range(n_columns)] for row in rows if row]


def rows(path, data):
    reader = {"csv": csv_rows, "workbook": workbook_rows}.get(kind(path))
    return reader(data) if reader and data is not None else None
