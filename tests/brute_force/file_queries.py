"""Expected results for the queries over files, events, the control table and the anomaly log."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction

from tests.brute_force import files, sheet_queries, values
from tests.brute_force.data_folder import group_by, select_versions, version
from tests.brute_force.sheets import verdict, get_worst_verdict
from tests.brute_force.values import INTEGER_BIT_WIDTHS, Type


def _opened(data, file_type):
    return [
        file
        for file in data.files
        if files.kind(file.file_path) == file_type and file.file_bytes is not None
    ]


def list_supported_files(data):
    for file in select_versions(data.files):
        path = file.file_path
        size = None if file.file_bytes is None else len(file.file_bytes)
        yield path, file.file_id, file.modified_at, files.name(path), path.rsplit(".")[
            -1
        ].lower(), size


def detect_encoding(data):
    return [
        (file.file_id, *files.encoding(file.file_bytes))
        for file in _opened(data, "csv")
    ]


def score_text_coherence(data):
    for file in _opened(data, "csv"):
        text = files.decode(file.file_bytes)
        n_invalid_chars = sum(
            c == "\N{REPLACEMENT CHARACTER}" or (c < " " and c not in "\t\r\n")
            for c in text
        )
        yield file.file_id, len(text), n_invalid_chars, 1 - n_invalid_chars / (
            len(text) or 1
        )


def detect_delimiter(data):
    return [
        (file.file_id, *files.delimiter(files.decode(file.file_bytes)))
        for file in _opened(data, "csv")
    ]


def _get_records(data, file_type):
    return [
        (file.file_id, *record)
        for file in _opened(data, file_type)
        for record in enumerate(file.records or [], -1)
    ]


def read_csv_files(data):
    return _get_records(data, "csv")


def read_workbooks(data):
    return _get_records(data, "workbook")


def read_named_worksheet(data):
    for file in _opened(data, "workbook"):
        rows = files.workbook_rows(file.file_bytes, "Dados") or []
        for row_no, cells in enumerate(rows[1:]):
            yield from (
                (file.file_id, row_no, pos, rows[0][pos], cell)
                for pos, cell in enumerate(cells)
                if cell
            )


def _detect_format(file):
    """Return (encoding, encoding confidence, delimiter, delimiter confidence)."""
    if files.kind(file.file_path) != "csv":
        return (None,) * 4
    return (
        *files.encoding(file.file_bytes),
        *files.delimiter(files.decode(file.file_bytes))[:2],
    )


def read_diagnostics(data):
    for file in data.files:
        if file.records:
            yield file.file_id, files.kind(file.file_path), *_detect_format(file), len(
                file.records
            ) - 1, len(file.records[0])


def reject_unusable_files(data):
    for file in data.files:
        if file.records is None:
            yield file.file_id, file.file_path, (
                "unreadable" if files.kind(file.file_path) else "unsupported"
            )
        elif not file.loads:
            yield file.file_id, file.file_path, (
                "empty_after_cleaning" if file.records[1:] else "no_rows"
            )


def file_quality_report(data):
    for file in (file for file in data.files if file.loads):
        sheet = file.sheet
        counts = [
            (len(column.cells), len(column.issues(column_type)))
            for column, _, column_type in sheet.resolved(data.locks, data.registry)
        ]
        n_values, n_invalid = map(sum, zip(*counts))
        sheet_counts = (
            len(sheet.rows),
            len(sheet.names),
            len(sheet.filled),
            len(sheet.rows) - len(sheet.kept),
        )
        status = get_worst_verdict(verdict(*count) for count in counts)[1]
        yield file.file_id, *_detect_format(file)[
            ::2
        ], *sheet_counts, n_values - n_invalid, n_invalid, status


def control_row(file):
    base_fields = (file.file_path, files.table(file.file_path), file.modified_at)
    sheet = file.sheet
    if not file.loads:
        return *base_fields, "ERRO", None, None, None
    return (
        *base_fields,
        "SUCESSO",
        len(sheet.kept),
        len(sheet.rows) - len(sheet.kept),
        len(sheet.names) - len(sheet.filled),
    )


def ingest_folder(data):
    """Return the expected control rows, with the error message replaced by a flag for its presence."""
    return [
        (*control_row(file), not file.loads) for file in select_versions(data.files)
    ]


def _exclude_pending_files(data, table_name):
    pending_paths = {file.file_path for file in data.pending}
    return [row for row in data[table_name] if row.file_path not in pending_paths]


def ingest_folder_changes(data):
    yield from ((*control_row(file), True) for file in data.pending)
    for row in _exclude_pending_files(data, "load_control"):
        counts = row.rows_loaded, row.rows_ignored, row.columns_removed
        yield row.file_path, row.target_table, row.modified_at, row.load_status, *counts, False


def _get_loaded_columns(data, versions):
    return [
        entry[:3]
        for entry in data.replay([file.sheet for file in versions if file.loads]).log
    ]


def ingest_folder_tables(data):
    for sheet, column, locked_type in _get_loaded_columns(
        data, select_versions(data.files)
    ):
        cells = column.convert(locked_type)
        yield from (
            (sheet.table, sheet.path, row_no, column.name, typed_value)
            for row_no, _, typed_value, _ in cells
            if typed_value
        )


def ingest_folder_quality(data):
    for sheet_columns in group_by(
        _get_loaded_columns(data, select_versions(data.files)),
        lambda entry: entry[0].id,
    ).values():
        sheet = sheet_columns[0][0]
        ambiguous_counts = Counter()
        for _, column, locked_type in sheet_columns:
            if locked_type.name in ("NUMERIC", *INTEGER_BIT_WIDTHS):
                number_formats = [
                    values.split_sign(cell)[2] for cell in column.cells.values()
                ]
                n_br, n_iso, _ = values.count_convention_evidence(column.cells.values())
                ambiguous_counts[n_br > 0, n_iso > 0] += number_formats.count(
                    "SINGLE_DOT_3DIGITS"
                )
        counts = {
            column.name: (len(column.cells), len(column.issues(locked_type)))
            for _, column, locked_type in sheet_columns
        }
        by_error_rate = sorted(
            (-Fraction(n_invalid, n_values), name)
            for name, (n_values, n_invalid) in counts.items()
            if n_invalid
        )
        totals = (
            *map(sum, zip(*counts.values())),
            ambiguous_counts[False, False],
            ambiguous_counts[True, True],
        )
        worst_verdict = get_worst_verdict(verdict(*count) for count in counts.values())
        yield sheet.path, sheet.table, sheet.modified_at, *totals, *worst_verdict, (
            by_error_rate[0][1] if by_error_rate else None
        )


def ingest_folder_schema_log(data):
    registry = {name: entry.readable() for name, entry in data.registry.items()}
    first_seen_paths = {}
    locked_types = {}
    replay = data.replay(
        [file.sheet for file in select_versions(data.files) if file.loads]
    )
    for sheet, column, locked_type, new_type, _ in replay.log:
        first_seen_paths.setdefault((sheet.table, column.name), sheet.path)
        old_type, registry[column.name], locked_types[sheet.table, column.name] = (
            registry.get(column.name),
            new_type,
            locked_type,
        )
        if old_type is None or old_type.ddl != new_type.ddl:
            change_kind = (
                "add"
                if old_type is None
                else "widen" if old_type.name == new_type.name else "retype"
            )
            is_regression = (change_kind, new_type.name) == ("retype", "TEXT")
            yield sheet.path, column.name, "registry", sheet.table, change_kind, old_type and old_type.ddl, new_type.ddl, is_regression
    for table, name, *change in sheet_queries.plan_schema_changes(data, locked_types):
        yield first_seen_paths[table, name], name, "table", table, *change


def _widen_locked_type(locked_type, recoverable_values):
    """Widen `locked_type` to fit `recoverable_values`: trimmed strings or numbers using a decimal point."""
    if locked_type.name == "VARCHAR":
        return locked_type._replace(length=max(map(len, recoverable_values)))
    parts = [
        values.format_decimal(Decimal(value)).lstrip("-").partition(".")
        for value in recoverable_values
    ]
    integer_digits, scale = (
        max(len(part[index]) for part in parts) for index in (0, 2)
    )
    if locked_type.name == "NUMERIC":
        return locked_type._replace(
            precision=integer_digits + 1 + (locked_type.scale or 0)
        )
    candidate_types = (
        Type(name)
        for name, bits in INTEGER_BIT_WIDTHS.items()
        if all(values.fits_bits(value, bits) for value in recoverable_values)
    )
    return next(
        candidate_types,
        values.widen(locked_type, Type("NUMERIC", integer_digits + scale, scale)),
    )


def recover_nulled_values(data):
    failed_cells = [
        (
            (sheet.table, column.name, locked_type),
            sheet.path,
            row_no,
            values.strip(raw_value),
            failure,
            column,
        )
        for sheet, column, locked_type in _get_loaded_columns(
            data, select_versions(data.files)
        )
        for row_no, raw_value, failure in column.issues(locked_type)
    ]
    for (table, name, locked_type), cells in group_by(
        failed_cells, lambda cell: cell[0]
    ).items():
        numbers = (
            values.number_text(cell[3], cell[5].convention)
            for cell in cells
            if locked_type.name in ("NUMERIC", *INTEGER_BIT_WIDTHS)
        )
        recoverable_values = [
            cell[3] for cell in cells if cell[4] == "too_long"
        ] + list(filter(None, numbers))
        widened_type = (
            _widen_locked_type(locked_type, recoverable_values)
            if recoverable_values
            else locked_type
        )
        typed_values = [
            values.convert(value, widened_type, column.convention, column.date_format)[
                0
            ]
            for *_, value, _, column in cells
        ]
        assert len(typed_values) - typed_values.count(None) == len(recoverable_values)
        yield from (
            (table, *cell[1:3], name, locked_type.ddl, widened_type.ddl, typed_value)
            for cell, typed_value in zip(cells, typed_values)
        )


def ingest_folder_anomalies(data):
    """Yield the expected anomaly log rows, with the reason replaced by a flag for its presence."""
    for row in _exclude_pending_files(data, "anomaly_log"):
        yield row.file_path, row.line_no, row.col_name, row.bad_value, row.expected_type, row.action_taken, True, False
    for sheet, column, locked_type in _get_loaded_columns(data, data.pending):
        for line_no, bad_value, _ in column.logged(locked_type):
            yield sheet.path, line_no, column.name, bad_value, locked_type.name, "Convertido para NULL", True, True


def ingest_folder_resume(data):
    attempted_versions = select_versions(data.files, min) + select_versions(data.files)
    loaded_sheets = {
        file.file_path: file.sheet for file in attempted_versions if file.loads
    }
    return [
        (path, sheet.table, sheet.modified_at, len(sheet.kept))
        for path, sheet in loaded_sheets.items()
    ]


def watch_folder(data):
    event_versions = set(map(version, data.announcements))
    return [
        control_row(file)
        for file in select_versions(
            file for file in data.files if version(file) in event_versions
        )
    ]


def stream_file_work_queue(data):
    for key, events in group_by(data.announcements, version).items():
        timestamps = [event.observed_at for event in events]
        was_created = any(event.event_kind == "created" for event in events)
        yield *key, len({event.event_id for event in events}), min(timestamps), max(
            timestamps
        ), was_created


def stream_new_files(data):
    for file in _opened(data, "csv"):
        if rows := (file.records or [])[1:]:
            yield file.file_id, file.sheet.table, len(rows), sum(
                len(cells) - cells.count(None) for cells in rows
            )


def find_changed_files(data):
    control_by_path = {row.file_path: row for row in data["load_control"]}
    for file in data.pending:
        row = control_by_path.get(file.file_path)
        reason = (
            "new"
            if row is None
            else "modified" if row.load_status == "SUCESSO" else "failed"
        )
        yield file.file_path, file.file_id, file.modified_at, row and row.modified_at, reason


def purge_before_retry(data):
    yield from (
        ("load_control", row.control_id, row.file_path)
        for row in _exclude_pending_files(data, "load_control")
    )
    yield from (
        ("anomaly_log", row.anomaly_id, row.file_path)
        for row in _exclude_pending_files(data, "anomaly_log")
    )


def reconcile_loaded_rows(data):
    control_by_path = {
        row.file_path: row
        for row in data["load_control"]
        if row.target_table == "t_faturamento"
    }
    target_rows_by_path = group_by(data["invoice_target"], lambda row: row.file_path)
    for path in {*control_by_path, *target_rows_by_path}:
        row, timestamps = control_by_path.get(path), [
            line.arquivo_atualizado_em for line in target_rows_by_path[path]
        ]
        if row is None:
            yield path, len(timestamps), None, "unrecorded"
            continue
        status_checks = {
            "failed": row.load_status != "SUCESSO",
            "missing": not timestamps,
            "other_version": set(timestamps) != {row.modified_at},
            "count_differs": row.rows_loaded != len(timestamps),
            "ok": True,
        }
        yield path, len(timestamps), row.rows_loaded, next(
            status for status, applies in status_checks.items() if applies
        )


def load_status_by_table(data):
    anomaly_counts = Counter(row.file_path for row in data["anomaly_log"])
    for table, rows in group_by(
        data["load_control"], lambda row: row.target_table
    ).items():
        successful_loads = [row for row in rows if row.load_status == "SUCESSO"]
        row_totals = sum(row.rows_loaded or 0 for row in successful_loads), sum(
            row.rows_ignored or 0 for row in successful_loads
        )
        latest_modified_at = max(
            (row.modified_at for row in successful_loads), default=None
        )
        counts = [
            anomaly_counts[path]
            for path in {row.file_path for row in rows}
            if path in anomaly_counts
        ]
        yield table, len(rows), len(rows) - len(
            successful_loads
        ), *row_totals, latest_modified_at, sum(counts), len(counts)


def rank_anomaly_hotspots(data):
    table_by_path = {row.file_path: row.target_table for row in data["load_control"]}
    matched_anomalies = [
        row for row in data["anomaly_log"] if row.file_path in table_by_path
    ]
    for table, rows in group_by(
        matched_anomalies, lambda row: table_by_path[row.file_path]
    ).items():
        ranked_columns = sorted(
            group_by(rows, lambda row: row.col_name).items(),
            key=lambda item: (-len(item[1]), item[0]),
        )
        for rank, (name, anomalies) in enumerate(ranked_columns, 1):
            most_common = min(
                Counter(row.bad_value for row in anomalies).items(),
                key=lambda item: (-item[1], item[0]),
            )
            yield table, name, len(anomalies), len(
                {row.file_path for row in anomalies}
            ), *most_common, rank
