"""Read worksheets from .xlsx and .xlsm workbooks stored in a `file_bytes` column.

Spark cannot open zip archives, so this is the only reader that runs Python in its tasks. It only
converts a worksheet to rows of text. The format limits a worksheet to about a million rows.
"""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice, takewhile
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from peneira.functions.paths import WORKBOOK_EXTENSIONS, has_extension
from peneira.operators.scaling import repartition_small_input
from peneira.sources.csv_files import HEADER_ROW

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs of the built-in date and time number formats, and the serial date epoch of each date system.
DATE_FORMAT_IDS = range(14, 23)
EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
EXCEL_EPOCH_1904 = datetime(1904, 1, 1)

# A number format token: quoted text, an escaped character, a bracketed expression, or any other character.
_FORMAT_TOKEN_PATTERN = re.compile(r'"[^"]*"?|[\\_*].|\[[^]]*]?|.', re.DOTALL)
_ELAPSED_TIME_PATTERN = re.compile(r"\[(h+|m+|s+)]")

# XML parts up to this size are parsed in one call, which is much faster than streaming them.
_STREAMING_THRESHOLD_BYTES = 64 << 10
_ROWS_PER_BATCH = 10_000
_RESULT_SCHEMA = (
    "row_no bigint, cells array<string>, n_rows bigint, n_columns int, problem string"
)
_RESULT_FIELDS = [
    pa.field("row_no", pa.int64()),
    pa.field("cells", pa.list_(pa.string())),
    pa.field("n_rows", pa.int64()),
    pa.field("n_columns", pa.int32()),
    pa.field("problem", pa.string()),
]


def _parse_xml_part(archive: zipfile.ZipFile, part: str) -> Element:
    with archive.open(part) as stream:
        return ElementTree.parse(stream).getroot()


def _find_by_tag(root: Element, tag: str) -> list[Element]:
    return [
        element
        for element in root.iter()
        if element.tag.endswith(tag) and element.tag.rpartition("}")[2] == tag
    ]


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the elements matching `tag`. Large parts are streamed, and their elements are cleared after use."""
    if archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        yield from _find_by_tag(_parse_xml_part(archive, part), tag)
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _extract_rich_text(element: Element) -> str:
    """Concatenate rich text runs, skipping phonetic hints and decoding escapes such as ``_x000D_``."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        text = element[0].text or ""
    else:
        runs = (
            child if child.tag.endswith("}t") else child.find("{*}t")
            for child in element
            if child.tag[-3:] != "rPh"
        )
        text = "".join(run.text or "" for run in runs if run is not None)
    return (
        re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def is_date_format(number_format: str) -> bool:
    """Return whether the first section of a custom format is a date or time of day, excluding durations."""
    tokens = list(
        takewhile(";".__ne__, _FORMAT_TOKEN_PATTERN.findall(number_format.lower()))
    )
    return not set(tokens).isdisjoint("dmyhs") and not any(
        map(_ELAPSED_TIME_PATTERN.fullmatch, tokens)
    )


def _get_date_styles(workbook: Element, styles: Element) -> dict[str, datetime]:
    """Map the index of each date-formatted cell style to the workbook's epoch."""
    is_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in _find_by_tag(workbook, "workbookPr")
    )
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for formats in _find_by_tag(styles, "numFmts"):
        is_date |= {
            int(fmt.get("numFmtId", 0)): is_date_format(fmt.get("formatCode", ""))
            for fmt in formats
        }
    format_ids = [
        int(style.get("numFmtId", 0))
        for group in _find_by_tag(styles, "cellXfs")
        for style in group
    ]
    epoch = EXCEL_EPOCH_1904 if is_1904 else EXCEL_EPOCH_1900
    return {
        str(style_index): epoch
        for style_index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _format_serial_date(days: str, epoch: datetime) -> str:
    try:
        return (epoch + timedelta(seconds=(float(days) * 86_400 + 0.5) // 1)).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return days


def _get_cell_text(
    cell: Element, shared_strings: list[str], date_styles: dict[str, datetime]
) -> str | None:
    cell_type = cell.get("t", "n")
    namespace = cell.tag[:-1]
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "true" if raw_value in ("1", "true") else "false"
    epoch = date_styles.get(cell.get("s", "0"))
    return (
        _format_serial_date(raw_value, epoch)
        if cell_type == "n" and epoch
        else raw_value
    )


def _parse_column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if len(letters) == 1 and "A" <= letters <= "Z":
        return ord(letters) - ord("A")
    if not (letters.isascii() and letters.isupper() and len(letters) <= 3):
        raise ValueError(f"bad cell address {address!r}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def read_worksheet(data: bytes, sheet_name: str | None = None) -> list[dict[int, str]]:
    """Read the non-empty rows of a worksheet (the first by default) as dicts of column index to text."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        workbook = _parse_xml_part(archive, workbook_part)
        sheet_parts = [
            parts[rel_id]
            for sheet in _find_by_tag(workbook, "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
            and sheet_name in (None, sheet.get("name"))
            and "chartsheets/" not in parts[rel_id]
        ]
        if not sheet_parts:
            return []

        shared_strings, date_styles = [], {}
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        if "styles" in parts:
            date_styles = _get_date_styles(
                workbook, _parse_xml_part(archive, parts["styles"])
            )

        rows = []
        for row in _iter_elements(archive, sheet_parts[0], "row"):
            row_values, column = {}, -1
            for cell in row.findall(row.tag.removesuffix("row") + "c"):
                column = (
                    _parse_column_index(address)
                    if (address := cell.get("r"))
                    else column + 1
                )
                if text := _get_cell_text(cell, shared_strings, date_styles):
                    row_values[column] = text
            if row_values:
                rows.append(row_values)
        return rows


def _iter_result_rows(data: bytes, sheet_name: str | None) -> Iterator[tuple]:
    try:
        rows = read_worksheet(data, sheet_name)
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, compression and XML libraries.
        yield None, None, None, None, f"not a readable workbook: {error!r}"
        return
    if not rows:
        yield None, None, None, None, None
        return
    n_columns = 1 + max(max(row) for row in rows)
    for row_no, row in enumerate(rows, HEADER_ROW):
        yield row_no, list(map(row.get, range(n_columns))), len(
            rows
        ) - 1, n_columns, None


def _read_batch(
    files: pa.RecordBatch, sheet_name: str | None
) -> Iterator[pa.RecordBatch]:
    file_metadata = files.drop_columns("file_bytes")
    results = (
        (index, *row)
        for index, data in enumerate(files["file_bytes"])
        for row in _iter_result_rows(data.as_py(), sheet_name)
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        indexes, *columns = zip(*chunk)
        batch = file_metadata.take(list(indexes))
        for field, values in zip(_RESULT_FIELDS, columns):
            batch = batch.append_column(field, pa.array(values, field.type))
        yield batch


def read_workbook_records(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Return `row_no` and `cells` for each non-empty worksheet row. The header is row -1.

    Each row also includes its worksheet's `n_rows` and `n_columns`. A workbook with no such rows yields
    one row of nulls, with `problem` set if it is corrupt.
    """
    workbooks = files.where(
        has_extension(col("file_path"), WORKBOOK_EXTENSIONS) & isnotnull("file_bytes")
    )
    schema = f"{workbooks.drop('file_bytes').schema.toDDL()}, {_RESULT_SCHEMA}"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _read_batch(batch, sheet_name)

    return repartition_small_input(workbooks, "file_id").mapInArrow(
        read_partition, schema
    )
