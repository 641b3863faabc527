"""In-memory representation of a test data folder."""

from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import files
from tests.brute_force.sheets import Replay, Sheet
from tests.brute_force.values import Type, strip


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def version(row):
    return row.file_path, row.modified_at


def select_versions(file_rows, selector=max):
    """Return the latest version of each supported file, or the earliest if `selector` is `min`."""
    versions_by_path = group_by(
        (file for file in file_rows if files.kind(file.file_path)),
        lambda file: file.file_path,
    )
    return [
        selector(versions, key=lambda file: (file.modified_at, file.file_id))
        for versions in versions_by_path.values()
    ]


def _type_from_row(row):
    sizes = row.num_precision, row.num_scale, row.varchar_len
    return Type(row.type_name, *sizes, row.is_identifier, row.identifier_kind)


@cache
class DataFolder:
    def __init__(self, path):
        self.path = path
        self._tables = {}

    def __getitem__(self, name):
        if name not in self._tables:
            rows = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
            self._tables[name] = [SimpleNamespace(**row) for row in rows]
        return self._tables[name]

    @cached_property
    def locks(self):
        return {
            (row.target_table, row.col_name): _type_from_row(row)
            for row in self["locked_columns"]
        }

    @cached_property
    def registry(self):
        return {row.col_name: _type_from_row(row) for row in self["column_registry"]}

    @cached_property
    def sheets(self):
        rows_by_sheet = group_by(self["raw_rows"], lambda row: row.sheet_id)
        return [
            Sheet(
                sheet.sheet_id,
                *version(sheet),
                sheet.headers,
                {row.row_no: row.cells for row in rows_by_sheet[sheet.sheet_id]},
            )
            for sheet in self["raw_sheets"]
        ]

    @cached_property
    def raw_columns(self):
        """Mapping from (sheet_id, pos) to the column's cells, keyed by row number."""
        columns = defaultdict(dict)
        for row in self["raw_rows"]:
            for pos, cell in enumerate(row.cells):
                columns[row.sheet_id, pos][row.row_no] = cell
        return dict(columns)

    @cached_property
    def resolved(self):
        """Resolved column types as (sheet, column, type_source, type) tuples."""
        return [
            (sheet, *resolution)
            for sheet in self.sheets
            for resolution in sheet.resolved(self.locks, self.registry)
        ]

    @cached_property
    def files(self):
        """All file versions, each with parsed `records` (None if unreadable) and a `sheet` (None without a header)."""
        for file in self["export_files"]:
            file.records, file.sheet = files.rows(file.file_path, file.file_bytes), None
            if file.records:
                file.sheet = Sheet(
                    file.file_id,
                    *version(file),
                    file.records[0],
                    dict(enumerate(file.records[1:])),
                )
            file.loads = bool(file.sheet and file.sheet.kept)
        return self["export_files"]

    @cached_property
    def pending(self):
        loaded_versions = {
            version(row) for row in self["load_control"] if row.load_status == "SUCESSO"
        }
        return [
            file
            for file in select_versions(self.files)
            if version(file) not in loaded_versions
        ]

    @cached_property
    def announcements(self):
        return [
            event
            for event in self["file_events"]
            if event.event_kind in ("created", "modified") and not event.is_directory
            if event.modified_at and files.kind(event.file_path)
        ]

    def replay(self, sheets):
        return Replay(sheets, self.locks, self.registry)

    def lineage(self, path, modified_at):
        unit_codes = [
            strip(row.unit_code)
            for row in sorted(self["unit_codes"], key=lambda row: row.unit_no)
        ]
        return (
            files.name(path),
            next(
                (code for code in unit_codes if code and code in files.stem(path)), None
            ),
            modified_at,
        )
