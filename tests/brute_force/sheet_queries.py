"""Expected results for the sheet, schema lock and column registry queries."""

import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from tests.brute_force import values
from tests.brute_force.data_folder import group_by
from tests.brute_force.sheets import verdict, get_worst_verdict
from tests.brute_force.values import Type, strip, get_non_blank_values, widen


def _get_raw_columns(data):
    return [(key, list(cells.values())) for key, cells in data.raw_columns.items()]


def _get_named_columns(data):
    names = {
        (sheet.id, pos): name
        for sheet in data.sheets
        for pos, name in enumerate(sheet.names)
    }
    return [
        (key, names[key], get_non_blank_values(cells))
        for key, cells in _get_raw_columns(data)
        if key in names
    ]


def route_files_to_tables(data):
    table_by_path = {sheet.path: sheet.table for sheet in data.sheets}
    file_counts = Counter(table_by_path.values())
    return [(path, table, file_counts[table]) for path, table in table_by_path.items()]


def add_lineage_columns(data):
    lineage_by_sheet = {
        sheet.id: data.lineage(sheet.path, sheet.modified_at) for sheet in data.sheets
    }
    return [
        (sheet.id, row_no, *lineage_by_sheet[sheet.id])
        for sheet in data.sheets
        for row_no in sheet.rows
    ]


def clean_headers(data):
    return [
        (sheet.id, pos, name)
        for sheet in data.sheets
        for pos, name in enumerate(sheet.names)
    ]


def find_empty_columns(data):
    return [
        (s.id, pos, header)
        for s in data.sheets
        for pos, header in enumerate(s.headers)
        if pos not in s.filled
    ]


def find_summary_rows(data):
    return [
        (sheet.id, row_no, *label)
        for sheet in data.sheets
        for row_no, label in sheet.summaries.items()
    ]


def clean_sheet_rows(data):
    return [
        (sheet.id, row_no, cells)
        for sheet in data.sheets
        for row_no, cells in sheet.kept.items()
    ]


def structure_report(data):
    for sheet in data.sheets:
        n_raw = len(sheet.rows)
        n_kept = len(sheet.kept)
        n_summaries = len(sheet.summaries)
        empty_columns = [
            name for pos, name in enumerate(sheet.names) if pos not in sheet.filled
        ]
        n_blank = n_raw - n_kept - n_summaries
        yield sheet.id, n_raw, len(sheet.names), n_kept, len(
            sheet.filled
        ), n_summaries, n_blank, empty_columns


def union_table_columns(data):
    sheet_counts = Counter(sheet.table for sheet in data.sheets)
    occurrences = [
        (sheet, pos, name)
        for sheet in data.sheets
        for pos, name in enumerate(sheet.names)
    ]
    for (table, name), group in group_by(
        occurrences, lambda row: (row[0].table, row[2])
    ).items():
        history = sorted(
            (sheet.modified_at, sheet.path, sheet.id) for sheet, _, _ in group
        )
        n_positions = len({pos for _, pos, _ in group})
        yield table, name, len(group), sheet_counts[table] - len(
            group
        ), n_positions, history[0][2], history[0][0], history[-1][0]


def classify_number_shapes(data):
    for (sheet_id, pos), cells in data.raw_columns.items():
        yield from (
            (sheet_id, row_no, pos, *values.split_sign(cell))
            for row_no, cell in cells.items()
        )


def detect_number_convention(data):
    return [
        (*key, *values.count_convention_evidence(cells), values.convention(cells))
        for key, cells in _get_raw_columns(data)
    ]


def parse_numbers(data):
    for (sheet_id, pos), cells in data.raw_columns.items():
        convention = values.convention(cells.values())
        normalized = {
            row_no: values.number_text(cell, convention)
            for row_no, cell in cells.items()
        }
        yield from (
            (sheet_id, row_no, pos, text) for row_no, text in normalized.items() if text
        )


def size_numeric_columns(data):
    numeric_columns = [
        (key, inferred)
        for key, cells in _get_raw_columns(data)
        if (inferred := values.infer_numeric_type(cells))
    ]
    return [
        (*key, n_numbers, *col_type[:3], confidence)
        for key, (n_numbers, col_type, confidence) in numeric_columns
    ]


def detect_identifier_columns(data):
    return [
        (*key, *detected)
        for key, cells in _get_raw_columns(data)
        if (detected := values.identifier(get_non_blank_values(cells)))
    ]


def exact_checksum_rates(data):
    """Return a mapping of (sheet_id, pos) to (n_digits, n_candidates, valid_rate)."""
    rates = {}
    for key, cells in _get_raw_columns(data):
        if candidates := values.usual_digits(get_non_blank_values(cells)):
            validator = {11: values.is_cpf, 14: values.is_cnpj}.get(
                len(candidates[0]), values.is_ean
            )
            rates[key] = (
                len(candidates[0]),
                len(candidates),
                sum(map(validator, candidates)) / len(candidates),
            )
    return rates


def detect_code_columns(data):
    return [
        (*key, name, evidence)
        for key, name, column in _get_named_columns(data)
        if (evidence := values.detect_code(column, name))
    ]


def profile_column_counts(data):
    return [(*key, *values.counts(cells)) for key, cells in _get_raw_columns(data)]


def profile_column_flags(data):
    return [
        (*key, *values.profile_flags(cells)) for key, cells in _get_raw_columns(data)
    ]


def profile_number_shapes(data):
    return [
        (*key, *values.profile_shapes(cells)) for key, cells in _get_raw_columns(data)
    ]


def detect_boolean_columns(data):
    return [
        (*key, name, *detected)
        for key, name, column in _get_named_columns(data)
        if (detected := values.detect_boolean(column, name))
    ]


def detect_date_formats(data):
    for key, cells in _get_raw_columns(data):
        best_format, n_parsed, date_type = values.detect_date_format(
            get_non_blank_values(cells)
        )
        if best_format:
            yield *key, best_format, len(
                get_non_blank_values(cells)
            ), n_parsed, date_type


def sample_column_values(data):
    for key, cells in data.raw_columns.items():
        samples = sorted(
            (row_no, strip(cell)) for row_no, cell in cells.items() if strip(cell)
        )[:6]
        yield from ((*key, rank, *sample) for rank, sample in enumerate(samples, 1))


def profile_cleaned_sheets(data):
    for sheet in data.sheets:
        for index, column in enumerate(sheet.columns):
            yield sheet.id, column.name, *values.profile_column(
                [cells[index] for _, cells in sorted(sheet.kept.items())]
            )


def infer_column_types(data):
    return [
        (s.id, column.name, *column.inferred, column.confidence)
        for s in data.sheets
        for column in s.columns
    ]


def widen_against_registry(data):
    for (table, name), lock in data.locks.items():
        yield table, name, *widen(
            data.registry[name].readable() if name in data.registry else None,
            lock.readable(),
        )


def _get_widest_type(col_types):
    widest = reduce(widen, col_types + col_types[:1])
    return (
        widest[:4] if widest.name in ("NUMERIC", "VARCHAR") else Type(widest.name)[:4]
    )


def rebuild_registry(data):
    keys_by_name = group_by(data.locks, lambda key: key[1])
    return [
        (
            name,
            len(keys),
            *_get_widest_type([data.locks[key].readable() for key in keys]),
        )
        for name, keys in keys_by_name.items()
    ]


def widen_table_schemas(data):
    inferred_types = [
        (s.table, column.name, column.inferred)
        for s in data.sheets
        for column in s.columns
        if column.cells
    ]
    for key, group in group_by(inferred_types, lambda row: row[:2]).items():
        col_types = [row[2] for row in group]
        yield *key, len(col_types), len(
            {col_type.name for col_type in col_types}
        ), *_get_widest_type(col_types)


def resolve_column_types(data):
    return [
        (s.id, c.name, s.table, source, *col_type, c.convention)
        for s, c, source, col_type in data.resolved
    ]


def registry_change_report(data):
    for sheet, column, source, col_type in data.resolved:
        if source == "registry" and col_type.name != (
            old_type_name := data.registry[column.name].readable().name
        ):
            yield sheet.id, column.name, sheet.table, old_type_name, column.inferred.name, col_type.name, col_type.name == "TEXT"


def lock_schemas_in_order(data):
    replay = data.replay(data.sheets)
    return [
        (*key, *lock, replay.locked_by.get(key)) for key, lock in replay.locks.items()
    ]


def upsert_column_registry(data):
    replay = data.replay(data.sheets)
    last_tables = {row.col_name: row.last_table for row in data["column_registry"]}
    last_tables |= {column.name: sheet.table for sheet, column, *_ in replay.log}
    sheet_counts = Counter(column.name for _, column, *_ in replay.log)
    return [
        (name, *entry, last_tables[name], sheet_counts[name])
        for name, entry in replay.registry.items()
    ]


def decision_log(data):
    for sheet, column, lock, entry, sets_lock in data.replay(data.sheets).log:
        yield sheet.id, column.name, sheet.table, lock.ddl, entry.ddl, sets_lock


def _parse_catalog_type(ddl):
    upper_ddl = re.sub("[a-z]", lambda match: match[0].upper(), ddl)
    aliases = {
        "BOOL": "BOOLEAN",
        "INT4": "INTEGER",
        "DECIMAL": "NUMERIC",
        "CHARACTER VARYING": "VARCHAR",
    }
    type_by_prefix = aliases | {name: name for name in values.KNOWN_TYPES}
    name = (
        "INTEGER"
        if upper_ddl == "INT"
        else next(
            (
                type_by_prefix[prefix]
                for prefix in type_by_prefix
                if upper_ddl.startswith(prefix)
            ),
            "TEXT",
        )
    )
    type_args, closing_paren, _ = ddl.partition("(")[2].partition(")")
    parts = [part.strip(" ") for part in type_args.split(",")]
    has_valid_size = (
        closing_paren
        and len(parts) <= 2
        and all(re.fullmatch("[0-9]{1,9}", part) for part in parts)
    )
    size, scale = [*map(int, parts), None][:2] if has_valid_size else (None, None)
    return {"NUMERIC": Type(name, size, scale), "VARCHAR": Type(name, length=size)}.get(
        name, Type(name)
    )


def normalize_stored_types(data):
    return [
        (row.target_table, row.col_name, *_parse_catalog_type(row.stored_type)[:4])
        for row in data["target_catalog"]
    ]


def render_column_types(data):
    for key, stored_lock in data.locks.items():
        lock = stored_lock.readable()
        spark_type_names = {
            "INTEGER": "int",
            "TIMESTAMP": "timestamp_ntz",
            "VARCHAR": "string",
            "TEXT": "string",
        }
        spark_type = spark_type_names.get(lock.name, lock.name.lower())
        precision = lock.precision or 0
        scale = lock.scale or 0
        if lock.name == "NUMERIC":
            fits_spark_decimal = 1 <= precision <= 38 and 0 <= scale <= precision
            spark_type = (
                f"decimal({precision},{scale})" if fits_spark_decimal else "string"
            )
        yield *key, lock.ddl, spark_type, (lock.name, spark_type) == (
            "NUMERIC",
            "string",
        )


def plan_schema_changes(data, locks=None):
    catalog = {
        (row.target_table, row.col_name): row.stored_type
        for row in data["target_catalog"]
    }
    for key, stored_lock in (locks or data.locks).items():
        lock = stored_lock.readable()
        if key not in catalog:
            yield *key, "add", None, lock.ddl, False
        elif (catalog_type := _parse_catalog_type(catalog[key])).name != lock.name:
            yield *key, "retype", catalog[key], lock.ddl, lock.name == "TEXT"
        elif any(
            (lock[i] or 0) > (catalog_type[i] or 0)
            for i in {"NUMERIC": (1, 2), "VARCHAR": (3,)}.get(lock.name, ())
        ):
            yield *key, "widen", catalog[key], lock.ddl, False


def type_sheets(data):
    for sheet, column, _, col_type in data.resolved:
        yield from (
            (sheet.id, row_no, column.name, col_type.name, typed_value)
            for row_no, _, typed_value, _ in column.convert(col_type)
        )


def collect_conversion_issues(data):
    for sheet, column, _, col_type in data.resolved:
        yield from (
            (sheet.id, row_no, column.name, raw, col_type.name, failure)
            for row_no, raw, failure in column.issues(col_type)
        )


def log_anomalies(data):
    for sheet, column, _, col_type in data.resolved:
        for line_no, bad_value, failure in column.logged(col_type):
            yield sheet.id, line_no, column.name, sheet.path, bad_value, col_type.name, failure, "Convertido para NULL"


def column_verdicts(data):
    column_counts = [
        (s.id, column.name, len(column.cells), len(column.issues(col_type)))
        for s, column, _, col_type in data.resolved
    ]
    return [(*row, verdict(*row[2:])) for row in column_counts]


def sheet_verdicts(data):
    verdicts_by_sheet = group_by(column_verdicts(data), lambda row: row[0])
    for sheet in data.sheets:
        columns = verdicts_by_sheet[sheet.id]
        ranked_by_failure_rate = sorted(
            (-Fraction(n_bad, n_values), name)
            for _, name, n_values, n_bad, _ in columns
            if n_bad
        )
        n_bad = sum(row[3] for row in columns)
        yield sheet.id, *get_worst_verdict(row[4] for row in columns), n_bad, (
            ranked_by_failure_rate[0][1] if ranked_by_failure_rate else None
        )


def column_quality_report(data):
    for sheet, column, _, col_type in data.resolved:
        n_values = len(column.cells)
        inferred = column.inferred
        rates = 1 - n_values / len(sheet.kept), (
            1 - len(column.issues(col_type)) / n_values if n_values else None
        )
        types = inferred.ddl, col_type.ddl, inferred.kind
        yield sheet.id, column.name, sheet.table, *types, column.convention, *rates, column.confidence


def find_outgrown_locks(data):
    overflows = []
    for sheet, column, source, col_type in data.resolved:
        key = sheet.table, column.name, col_type.name
        for _, raw, failure in column.issues(col_type) if source == "lock" else []:
            if failure == "too_long":
                overflows.append((key, sheet.id, None, None, len(strip(raw))))
            elif failure in ("not_integer", "out_of_range") and (
                normalized := values.number_text(raw, column.convention)
            ):
                integer_part, _, fractional_part = (
                    values.format_decimal(Decimal(normalized))
                    .lstrip("-")
                    .partition(".")
                )
                overflows.append(
                    (key, sheet.id, len(integer_part), len(fractional_part), None)
                )
    for key, cells in group_by(overflows, lambda cell: cell[0]).items():
        _, sheet_ids, *sizes = zip(*cells)
        yield *key, len(cells), len(set(sheet_ids)), *(
            None if None in size else max(size) for size in sizes
        )


def find_silent_losses(data):
    losses = [
        (
            (sheet.table, column.name, loss[0]),
            sheet.id,
            row_no,
            raw,
            typed_value,
            loss[1],
        )
        for sheet, column, _, col_type in data.resolved
        for row_no, raw, typed_value, _ in column.convert(col_type)
        if typed_value
        and (
            loss := values.detect_conversion_loss(
                values.strip(raw),
                typed_value,
                col_type,
                column.convention,
                column.date_format,
            )
        )
    ]
    for key, cells in group_by(sorted(losses), lambda cell: cell[0]).items():
        total_rounding_error = (
            float(sum(cell[5] for cell in cells)) if key[2] == "rounded" else None
        )
        yield *key, len(cells), len({cell[1] for cell in cells}), *cells[0][
            3:5
        ], total_rounding_error
