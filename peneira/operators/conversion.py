"""Apply type converters to long-format cells, rows of cells and wide tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from peneira.functions.conversion import CONVERTERS, FILE_RULES, TYPE_RULES, Converter
from peneira.functions.fields import (
    MAX_CALLS_PER_STEP,
    Field,
    Fields,
    derive_columns,
    derive_columns_in_steps,
)
from peneira.functions.text import first_match, strip
from peneira.functions.types import NUMBER_TYPES, TEMPORAL_TYPES, ColumnType
from peneira.operators import findings, measures
from peneira.operators.cells import (
    explode_listed_cells,
    filter_non_blank_cells,
    unpivot_table,
)
from peneira.operators.regrouping import regroup
from peneira.operators.scaling import join_file_metadata
from peneira.operators.versions import VERSION_KEY
from peneira.options import DEFAULT_THRESHOLDS, Thresholds

FAILURE_SUFFIX = "_failure"

# With more columns, projections exceed the 100-field limit above which Spark splits the generated code itself.
_MAX_FUSED_COLUMNS = 25
_ISSUE_SCHEMA = (
    "col_name string, raw_value string, expected_type string, failure string"
)


def _outcome_fields(result: Field, failure: Field) -> Fields:
    return {
        "typed_value": result,
        "failure": lambda cell: when(
            cell.typed_value.isNull() & (cell.value != ""), failure(cell)
        ),
    }


def _dispatch_by_type(attribute: str) -> Field:
    return lambda cell: first_match(
        (converter.applies(cell), getattr(converter, attribute)(cell))
        for converter in CONVERTERS
    )


def _converter_fields(converter: Converter) -> Fields:
    return (
        _STRIPPED_FIELDS
        | converter.fields
        | _outcome_fields(converter.result, converter.failure)
    )


_STRIPPED_FIELDS: Fields = {"value": lambda cell: strip(cell.raw)}
_FIELDS_BY_TYPE = {
    name: _converter_fields(converter)
    for converter in CONVERTERS
    for name in converter.type_names
}
_ALL_TYPE_FIELDS: Fields = {
    **{
        name: field
        for converter in CONVERTERS
        for name, field in converter.fields.items()
    },
    **_outcome_fields(_dispatch_by_type("result"), _dispatch_by_type("failure")),
}


def column_rules(column_type: str) -> list[str]:
    """Return the rule columns the converters require, taking the type rules from the struct `column_type`."""
    return [*(f"{column_type}.{name}" for name in TYPE_RULES), *FILE_RULES]


def convert_cells(cells: DataFrame) -> DataFrame:
    """Add `typed_value` and `failure` to cells that have a `value` and their `column_rules`."""
    return derive_columns_in_steps(cells, _ALL_TYPE_FIELDS)


def _issue_struct(
    col_name: Column, raw: Column, type_name: Column, failure: Column
) -> Column:
    fields = {
        "col_name": col_name,
        "raw_value": raw,
        "expected_type": type_name,
        "failure": failure,
    }
    return when(
        failure.isNotNull(),
        struct(*(field.alias(name) for name, field in fields.items())),
    )


def convert_rows(rows: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Convert the `cells` listed in each row's `columns`, and reassemble them into one row.

    Each entry of `columns` has `pos`, `col_name`, the `column_rules` and a `slot`. The result has the
    `passthrough_columns`, a `typed_values` array indexed by slot, and an `issues` array.
    """
    cells = convert_cells(
        derive_columns(
            explode_listed_cells(rows.withColumn("first_pos", col("columns")[0].pos)),
            _STRIPPED_FIELDS,
        )
    )
    # Issues are rare, so serialise them as one JSON string rather than four mostly null columns.
    issue_json = to_json(
        _issue_struct(col("col_name"), col("raw"), col("type_name"), col("failure"))
    )
    regrouped = regroup(
        cells,
        passthrough_columns,
        col("pos") == col("first_pos"),
        col("slot"),
        col("typed_value"),
        issue_json,
    )
    issues = transform("notes", lambda json_str: from_json(json_str, _ISSUE_SCHEMA))
    return regrouped.select(
        *passthrough_columns,
        col("values").alias("typed_values"),
        issues.alias("issues"),
    )


def format_dependent_columns(schema: Mapping[str, ColumnType]) -> list[str]:
    return [
        name
        for name, col_type in schema.items()
        if col_type.type_name in NUMBER_TYPES + TEMPORAL_TYPES
    ]


def infer_parsing_rules(
    table: DataFrame,
    schema: Mapping[str, ColumnType],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    file_key: Sequence[str] = VERSION_KEY,
) -> DataFrame:
    """Infer a `reading` map per file, from each numeric or temporal column to its convention and format."""
    cells = filter_non_blank_cells(
        unpivot_table(table, file_key, format_dependent_columns(schema))
    )
    metrics = measures.aggregate_metrics(
        cells, [*file_key, "col_name"], measures.PARSING_EVIDENCE
    )
    rules_map = map_from_entries(collect_list(struct("col_name", struct(*FILE_RULES))))
    return (
        derive_columns(metrics, findings.parsing_rule_fields(thresholds))
        .groupBy(*file_key)
        .agg(rules_map.alias("reading"))
    )


def convert_table(
    table: DataFrame,
    schema: Mapping[str, ColumnType],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Convert the string columns in `schema` to their target types, keeping rows with invalid values.

    Numbers and dates are parsed with the rules for each row's file version, which come from
    `infer_parsing_rules` unless the table already has a `reading` column. Adds a ``<name>_failure``
    column for each converted column and an `issues` array for each row.
    """
    df = table
    format_columns = format_dependent_columns(schema)
    if format_columns and "reading" not in table.columns:
        df = join_file_metadata(
            table,
            infer_parsing_rules(table, schema, thresholds),
            VERSION_KEY,
            "row_no",
            "left",
        )

    prefixes = {name: f"#{index} " for index, name in enumerate(schema)}
    inputs = {}
    for name, prefix in prefixes.items():
        column_inputs = {"raw": col(name)} | {
            rule: lit(asdict(schema[name])[rule]) for rule in TYPE_RULES
        }
        if name in format_columns:
            column_inputs |= {rule: col("reading")[name][rule] for rule in FILE_RULES}
        inputs |= {prefix + rule: value for rule, value in column_inputs.items()}
    rules = (
        (prefix, _FIELDS_BY_TYPE[schema[name].type_name])
        for name, prefix in prefixes.items()
    )
    if len(schema) > _MAX_FUSED_COLUMNS:
        df = derive_columns(df.withColumns(inputs), *rules)
    else:
        # The types are literals, so constant folding removes about half of each rule.
        df = derive_columns_in_steps(
            df.withColumns(inputs), *rules, calls_per_step=2 * MAX_CALLS_PER_STEP
        )

    failures = {name: col(prefix + "failure") for name, prefix in prefixes.items()}
    issues = (
        _issue_struct(lit(name), col(name), lit(schema[name].type_name), failures[name])
        for name in schema
    )
    return df.select(
        *(name for name in table.columns if name not in (*schema, "reading")),
        *(
            col(prefixes[name] + "typed_value").cast(col_type.spark_type).alias(name)
            for name, col_type in schema.items()
        ),
        *(failure.alias(name + FAILURE_SUFFIX) for name, failure in failures.items()),
        when(coalesce(*failures.values()).isNotNull(), array(*issues)).alias("issues"),
    )
