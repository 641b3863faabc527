"""Normalize a sheet's header cells into unique column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from peneira.functions.fields import Fields, ColumnAccessor
from peneira.functions.text import WHITE_SPACE_CLASS, lower_case, strip

# Columns with an empty or placeholder header are named with this prefix plus their position.
UNNAMED_COLUMN_PREFIX = "coluna_sem_nome_"


def _normalize_header(header: Column) -> Column:
    """Normalize a stripped header to lowercase letters, numbers and underscores.

    For example, ``Cód. Cliente`` becomes ``cód_cliente``.
    """
    lowercased = coalesce(lower_case(header), lit(""))
    sanitized = regexp_replace(
        lowercased, rf"^nan\z|[^\p{{L}}\p{{N}}_{WHITE_SPACE_CLASS}]", ""
    )
    return regexp_replace(sanitized, f"{WHITE_SPACE_CLASS}+", "_")


def _name_or_default(name: Column, pos: Column) -> Column:
    default_name = concat(lit(UNNAMED_COLUMN_PREFIX), pos.cast("string"))
    return when((name == "") | name.contains("unnamed"), default_name).otherwise(name)


def _append_unique(taken: Column, name: Column) -> Column:
    suffixes = sequence(lit(2), size(taken) + 1)
    candidates = transform(
        suffixes, lambda suffix: concat_ws("_", name, suffix.cast("string"))
    )
    unique_name = when(
        array_contains(taken, name), array_except(candidates, taken)[0]
    ).otherwise(name)
    return concat(taken, array(unique_name))


def _deduplicate_names(sheet: ColumnAccessor) -> Column:
    """Deduplicate column names from left to right by appending the first unused suffix (_2, _3, ...)."""
    names = sheet.cleaned_headers
    unique_names = aggregate(names, array().cast("array<string>"), _append_unique)
    return when(size(array_distinct(names)) == size(names), names).otherwise(
        unique_names
    )


# Derived from the `headers` array column.
NAMING_FIELDS: Fields = {
    "stripped_headers": lambda sheet: transform(sheet.headers, strip),
    "cleaned_headers": lambda sheet: transform(
        transform(sheet.stripped_headers, _normalize_header), _name_or_default
    ),
    "col_names": _deduplicate_names,
}
