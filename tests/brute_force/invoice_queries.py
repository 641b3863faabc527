"""Expected results for the invoice report queries."""

from datetime import date, datetime, time
from decimal import Decimal
from functools import cache

from tests.brute_force import values
from tests.brute_force.data_folder import group_by, version
from tests.brute_force.sheets import verdict
from tests.brute_force.values import Type, digits, strip, get_non_blank_values

CODE_FIELD = Type("TEXT", is_identifier=True), str
FIELDS = {
    "nota": (Type("INTEGER"), int),
    "cod_cliente": CODE_FIELD,
    "cnpj_cliente": CODE_FIELD,
    "cpf_motorista": CODE_FIELD,
    "ean": CODE_FIELD,
    "produto": (Type("VARCHAR", length=40), str),
    "quantidade": (Type("SMALLINT"), int),
    "valor_total": (Type("NUMERIC", 8, 2), Decimal),
    "peso_kg": (Type("NUMERIC", 9, 3), Decimal),
    "emissao": (Type("DATE"), date.fromisoformat),
    "entrega_em": (Type("TIMESTAMP"), datetime.fromisoformat),
    "bonificado": (Type("BOOLEAN"), "true".__eq__),
    "observacao": (Type("TEXT"), str),
}
LINEAGE_COLUMNS = (
    "file_path",
    "arquivo_origem",
    "unb_arquivo",
    "arquivo_atualizado_em",
)


def _get_column_cells(lines, name):
    return [getattr(line, name) for line in lines]


@cache
def _convert_fields(data):
    """Convert every invoice field and return a mapping of (line_id, field) to (value, failure)."""
    results = {}
    for lines in group_by(data["invoice_export"], version).values():
        for name, (target_type, parse) in FIELDS.items():
            column_values = get_non_blank_values(_get_column_cells(lines, name))
            formats = (
                values.convention(column_values),
                values.detect_date_format(column_values)[0],
            )
            for line in lines:
                if value := strip(getattr(line, name)):
                    text, failure = values.convert(value, target_type, *formats)
                    results[line.line_id, name] = text and parse(text), failure
                else:
                    results[line.line_id, name] = value if parse is str else None, None
    return results


def _get_typed_values(data, line, names):
    return [_convert_fields(data)[line.line_id, name][0] for name in names]


def _convert_with_failures(data, names, format_failure=bool):
    for line in data["invoice_export"]:
        failures = [
            format_failure(_convert_fields(data)[line.line_id, name][1])
            for name in names
        ]
        yield line.line_id, *_get_typed_values(data, line, names), *failures


def convert_booleans(data):
    return _convert_with_failures(data, ["bonificado"])


def convert_integers(data):
    return _convert_with_failures(data, ["nota", "quantidade"])


def convert_decimals(data):
    return _convert_with_failures(
        data, ["valor_total", "peso_kg"], lambda failure: failure
    )


def convert_text(data):
    return [row[:-1] for row in _convert_with_failures(data, ["produto", "observacao"])]


def convert_dates(data):
    return _convert_with_failures(data, ["emissao", "entrega_em"])


def normalize_identifiers(data):
    names = [name for name in FIELDS if FIELDS[name] is CODE_FIELD]
    return [
        (line.line_id, *_get_typed_values(data, line, names))
        for line in data["invoice_export"]
    ]


def unpivot_export_cells(data):
    cells = [
        (line.line_id, name, getattr(line, name))
        for line in data["invoice_export"]
        for name in FIELDS
    ]
    return [
        (line_id, name, strip(cell), strip(cell) != cell)
        for line_id, name, cell in cells
        if strip(cell)
    ]


def parse_states_strict(data):
    for lines in group_by(data["invoice_export"], version).values():
        for name in ("quantidade", "valor_total", "peso_kg"):
            convention = values.convention(_get_column_cells(lines, name), guess=False)
            for line, cell in zip(lines, _get_column_cells(lines, name)):
                normalized = values.number_text(cell, convention)
                shape = values.split_sign(cell)[2]
                unparsed_state = {
                    "EMPTY": "EMPTY",
                    "SINGLE_DOT_3DIGITS": "AMBIGUOUS",
                }.get(shape, "INVALID")
                yield line.line_id, name, (
                    "NORMALIZED" if normalized else unparsed_state
                ), normalized


def validate_cpf(data):
    for line in data["invoice_export"]:
        cpf = line.cpf_motorista and digits(line.cpf_motorista)
        if not strip(line.cpf_motorista):
            yield line.line_id, cpf, "blank"
        elif len(cpf) != 11:
            yield line.line_id, cpf, "wrong_length"
        elif len(set(cpf)) == 1:
            yield line.line_id, cpf, "repeated_digit"
        else:
            yield line.line_id, cpf, "valid" if values.is_cpf(cpf) else "bad_check"


def validate_cnpj(data):
    for cnpj, lines in group_by(
        data["invoice_export"], lambda line: digits(line.cnpj_cliente or "")
    ).items():
        if cnpj:
            distinct_counts = [
                len(set(_get_column_cells(lines, name)))
                for name in ("file_path", "cnpj_cliente")
            ]
            yield cnpj, values.is_cnpj(cnpj), len(lines), *distinct_counts


def validate_ean(data):
    eans = [
        (line.line_id, digits(line.ean))
        for line in data["invoice_export"]
        if strip(line.ean)
    ]
    return [
        (line_id, ean, values.compute_ean_check_digit(ean), values.is_ean(ean))
        for line_id, ean in eans
    ]


def profile_wide_export(data):
    lines = sorted(data["invoice_export"], key=lambda line: line.line_id)
    for name in FIELDS:
        profile = values.profile_column(_get_column_cells(lines, name))
        yield name, *profile[:3], *profile[4:]


def exact_distinct_values(data):
    """Return a mapping of (col_name, file_month) to exact (n_values, n_distinct) counts."""
    lines_by_month = group_by(
        data["invoice_export"], lambda line: f"{line.modified_at:%Y-%m}"
    ) | {"all": data["invoice_export"]}
    columns = {
        (name, month): get_non_blank_values(_get_column_cells(lines, name))
        for month, lines in lines_by_month.items()
        for name in FIELDS
    }
    return {
        key: (len(column_values), len(set(column_values)))
        for key, column_values in columns.items()
        if column_values
    }


def export_types_by_version(data):
    inferred_types = [
        (name, values.infer_type(column_values, name)[0], len(lines))
        for lines in group_by(data["invoice_export"], version).values()
        for name in FIELDS
        if (column_values := get_non_blank_values(_get_column_cells(lines, name)))
    ]
    for key, group in group_by(
        inferred_types, lambda row: (row[0], row[1].name, row[1].is_identifier)
    ).items():
        _, col_types, line_counts = zip(*group)
        numeric_types = [
            col_type for col_type in col_types if col_type.name == "NUMERIC"
        ]
        max_sizes = (
            max(
                (col_type.precision - col_type.scale for col_type in numeric_types),
                default=None,
            ),
            max((col_type.scale for col_type in numeric_types), default=None),
            max(
                (col_type.length for col_type in col_types if col_type.length),
                default=None,
            ),
        )
        yield *key, len(group), sum(line_counts), *max_sizes


def _get_latest_lines(data):
    lines_by_path = group_by(data["invoice_export"], lambda line: line.file_path)
    latest_versions = {max(map(version, lines)) for lines in lines_by_path.values()}
    return [line for line in data["invoice_export"] if version(line) in latest_versions]


def load_invoice_export(data):
    for line in _get_latest_lines(data):
        yield line.line_id, *_get_typed_values(
            data, line, FIELDS
        ), line.file_path, *data.lineage(*version(line))


def merge_invoice_export(data):
    yield from (row[1:] for row in load_invoice_export(data))
    replaced_paths = set(_get_column_cells(data["invoice_export"], "file_path"))
    for row in data["invoice_target"]:
        if row.file_path not in replaced_paths:
            yield tuple(
                getattr(row, name, None) for name in (*FIELDS, *LINEAGE_COLUMNS)
            )


def apply_type_corrections(data):
    for row in data["invoice_target"]:
        nota = None if row.nota is None else str(row.nota)
        emissao = row.emissao and datetime.combine(row.emissao, time())
        yield tuple((vars(row) | {"nota": nota, "emissao": emissao}).values())


def stream_replace_modified_files(data):
    return [
        (line.line_id, *version(line), line.row_no, line.nota, line.valor_total)
        for line in _get_latest_lines(data)
    ]


def stream_export_verdicts(data):
    for key, lines in group_by(data["invoice_export"], version).items():
        for name in ("produto", "emissao", "entrega_em", "bonificado"):
            n_values = len(get_non_blank_values(_get_column_cells(lines, name)))
            n_bad = sum(
                _convert_fields(data)[line.line_id, name][1] is not None
                for line in lines
            )
            yield *key, name, n_values, n_bad, verdict(n_values, n_bad)


def _get_conversion_outcomes(cells, target_type):
    """Yield (lost, altered) conversion flags for each non-blank value in one file's column."""
    is_text = all(cell is None or isinstance(cell, str) for cell in cells)
    column_values = get_non_blank_values(
        cells
        if is_text
        else [
            values.format_decimal(Decimal(cell)) for cell in cells if cell is not None
        ]
    )
    formats = (
        values.convention(column_values) if is_text else "ISO"
    ), values.detect_date_format(column_values)[0]
    for value in column_values:
        typed_value, failure = values.convert(value, target_type, *formats)
        yield bool(failure), bool(
            typed_value
            and values.detect_conversion_loss(value, typed_value, target_type, *formats)
        )


def assess_correction_losses(data):
    proposals = [
        ("invoice_target", "nota", Type("SMALLINT")),
        ("invoice_target", "valor_total", Type("NUMERIC", 12, 0)),
        ("invoice_target", "ean", Type("BIGINT")),
        ("invoice_target", "produto", Type("VARCHAR", length=30)),
        ("invoice_export", "quantidade", Type("INTEGER")),
        ("invoice_export", "peso_kg", Type("NUMERIC", 9, 2)),
        ("invoice_export", "entrega_em", Type("DATE")),
    ]
    for table, name, target_type in proposals:
        lines_by_file = group_by(
            data[table],
            version if table == "invoice_export" else lambda row: row.file_path,
        )
        outcomes = [
            list(_get_conversion_outcomes(_get_column_cells(lines, name), target_type))
            for lines in lines_by_file.values()
        ]
        lost, altered = (
            [outcome[index] for file_outcomes in outcomes for outcome in file_outcomes]
            for index in (0, 1)
        )
        n_affected_files = sum(
            any(map(any, file_outcomes)) for file_outcomes in outcomes
        )
        yield table, name, target_type.ddl, len(lost), sum(lost), sum(
            altered
        ), n_affected_files, n_affected_files == 0
