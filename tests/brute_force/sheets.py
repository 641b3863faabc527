"""Reference implementation of sheet cleaning, type resolution and sequential schema locking."""

import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import count

from tests.brute_force import files, values
from tests.brute_force.values import WHITESPACE, strip, widen


def normalize_column_names(headers):
    names = []
    for pos, header in enumerate(headers):
        text = strip(header or "").lower()
        sanitized = "".join(
            c for c in text if files.is_word_character(c) or c in "_" + WHITESPACE
        )
        name = re.sub(f"[{WHITESPACE}]+", "_", sanitized)
        if text == "nan" or not name or "unnamed" in name:
            name = f"coluna_sem_nome_{pos}"
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


class Column:
    """A cleaned column; `cells` maps the row numbers of its non-blank cells to their raw text."""

    def __init__(self, name, cells):
        self.name, self.cells = name, cells
        stripped = values.get_non_blank_values(cells.values())
        self.inferred, self.confidence = values.infer_type(stripped, name)
        self.convention = values.convention(stripped)
        self.date_format = values.detect_date_format(stripped)[0]

    def convert(self, target_type):
        """Convert each cell and return (row_no, raw, typed_value, failure) tuples in row order."""
        return [
            (
                row_no,
                raw,
                *values.convert(
                    strip(raw), target_type, self.convention, self.date_format
                ),
            )
            for row_no, raw in sorted(self.cells.items())
        ]

    def issues(self, target_type):
        return [
            (row_no, raw, failure)
            for row_no, raw, _, failure in self.convert(target_type)
            if failure
        ]

    def logged(self, target_type):
        """Return (line_no, bad_value, failure) anomaly log entries, at most 500 per failure type."""
        entries = [
            (row_no + 2, raw[:2000], failure)
            for row_no, raw, failure in self.issues(target_type)
        ]
        failures = {entry[2] for entry in entries}
        return [
            entry
            for failure in failures
            for entry in [
                candidate for candidate in entries if candidate[2] == failure
            ][:500]
        ]


@dataclass
class Sheet:
    id: int
    path: str
    modified_at: datetime
    headers: list
    rows: dict

    def __post_init__(self):
        n_columns = len(self.headers)
        self.table, self.names = files.table(self.path), normalize_column_names(
            self.headers
        )
        aligned_rows = {
            row_no: (cells + [None] * n_columns)[:n_columns]
            for row_no, cells in self.rows.items()
        }
        self.filled = [
            pos
            for pos in range(n_columns)
            if any(strip(cells[pos]) for cells in aligned_rows.values())
        ]
        self.summaries, self.kept = {}, {}
        for row_no, cells in aligned_rows.items():
            leading_cells = [(pos, strip(cells[pos] or "")) for pos in self.filled[:3]]
            if labels := [
                cell
                for cell in leading_cells
                if re.match("(?ai)total|subtotal|resumo", cell[1])
            ]:
                self.summaries[row_no] = labels[0]
            elif values.get_non_blank_values(cells):
                self.kept[row_no] = [cells[pos] for pos in self.filled]

    @cached_property
    def columns(self):
        return [
            Column(
                self.names[pos],
                {
                    row_no: cells[index]
                    for row_no, cells in self.kept.items()
                    if strip(cells[index])
                },
            )
            for index, pos in enumerate(self.filled if self.kept else [])
        ]

    def resolved(self, locks, registry):
        """Resolve each column's type and yield (column, type_source, type)."""
        for column in self.columns:
            if (self.table, column.name) in locks:
                yield column, "lock", locks[self.table, column.name].readable()
            elif column.name in registry:
                yield column, "registry", widen(
                    registry[column.name].readable(), column.inferred
                )
            else:
                yield column, "file", column.inferred


class Replay:
    """Apply sheets to the schema locks and column registry in modification order.

    Each `log` entry is (sheet, column, lock, updated registry entry, whether the sheet set the lock).
    """

    def __init__(self, sheets, locks, registry):
        self.locks = dict(locks)
        self.registry = dict(registry)
        self.locked_by = {}
        self.log = []
        for sheet in sorted(
            sheets, key=lambda sheet: (sheet.modified_at, sheet.path, sheet.id)
        ):
            for column in sheet.columns:
                if column.cells:
                    self._take(sheet, column)

    def _take(self, sheet, column):
        key = sheet.table, column.name
        registry_type = (
            self.registry[column.name].readable()
            if column.name in self.registry
            else None
        )
        sets_lock = key not in self.locks
        if sets_lock:
            self.locks[key], self.locked_by[key] = (
                widen(registry_type, column.inferred),
                sheet.id,
            )
        lock = self.locks[key].readable()
        self.registry[column.name] = widen(registry_type, lock)
        self.log.append((sheet, column, lock, self.registry[column.name], sets_lock))


def verdict(n_values, n_bad):
    if n_bad == 0:
        return "STRICT_OK"
    return (
        "ACCEPT"
        if n_bad * 1000 <= n_values
        else "WARN" if n_bad * 100 <= n_values else "BLOCK"
    )


def get_worst_verdict(verdicts):
    """Return (verdict, report_status) for the most severe verdict."""
    severity_order = ["STRICT_OK", "ACCEPT", "WARN", "BLOCK"]
    worst = max(verdicts, key=severity_order.index, default="STRICT_OK")
    return worst, {"WARN": "SUCCESS_WITH_WARNINGS", "BLOCK": "BLOCKED"}.get(
        worst, "SUCCESS"
    )
