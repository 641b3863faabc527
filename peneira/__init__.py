"""Load folders of dirty CSV and spreadsheet exports into typed, audited tables with Spark."""

from peneira.functions.types import ColumnType
from peneira.operators.corrections import assess_corrections
from peneira.options import Thresholds
from peneira.plans.recovery import repair_narrow_locks
from peneira.plans.report_load import load_report
from peneira.plans.sheet_typing import SheetTyping
from peneira.session import build_session
from peneira.sinks.warehouse import Warehouse
from peneira.sources.files import FileTable
from peneira.sources.folder import Folder

__all__ = [
    "ColumnType",
    "FileTable",
    "Folder",
    "SheetTyping",
    "Thresholds",
    "Warehouse",
    "assess_corrections",
    "build_session",
    "load_report",
    "repair_narrow_locks",
]
