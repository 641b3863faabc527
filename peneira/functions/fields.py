"""Named intermediate columns for cell-level expressions.

Parsing a number takes several steps, each of which references the previous one more than once. In a
single nested expression, the early steps would be re-evaluated at every reference. Instead, a rule is
defined as an ordered dict of *fields*, each a function of the preceding fields::

    {"value": lambda cell: strip(cell.raw), "figure": lambda cell: figure(cell.value)}

`derive_columns` adds these fields to a DataFrame as columns. Spark prunes any that are unused.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

# Generated methods with about this many function calls are small enough to compile quickly.
MAX_CALLS_PER_STEP = 40
STEP_COLUMN = "#step"


class ColumnAccessor:
    """Exposes columns with a common prefix as attributes and tracks which ones are accessed."""

    def __init__(self, prefix: str):
        self._prefix = prefix
        self.names_read: set[str] = set()

    def __getattr__(self, name: str) -> Column:
        self.names_read.add(self._prefix + name)
        return _cached_col(self._prefix + name)


Field = Callable[[ColumnAccessor], Column]
Fields = dict[str, Field]
# Fields, optionally paired with a prefix applied to all their input and output column names.
FieldGroup = Fields | tuple[str, Fields]

_cached_col = lru_cache(maxsize=4096)(col)


class _BuiltField(NamedTuple):
    column: Column
    inputs: set[str]
    n_calls: int


@lru_cache(maxsize=4096)
def _build_field(field: Field, prefix: str) -> _BuiltField:
    """Build a field's column expression. Cached because every expression node requires a JVM call."""
    accessor = ColumnAccessor(prefix)
    column = field(accessor)
    return _BuiltField(column, accessor.names_read, str(column).count("("))


def as_column(field: Field) -> Column:
    return _build_field(field, "").column


def _plan_projections(groups: Sequence[FieldGroup]) -> list[dict[str, _BuiltField]]:
    """Group the fields into as few projections as their dependencies allow."""
    projections: dict[int, dict[str, _BuiltField]] = defaultdict(dict)
    write_levels: dict[str, int] = {}
    read_levels: dict[str, int] = defaultdict(int)
    for prefix, fields in (
        group if isinstance(group, tuple) else ("", group) for group in groups
    ):
        for name, field in fields.items():
            built_field = _build_field(field, prefix)
            level = max(
                [
                    read_levels[prefix + name],
                    *(write_levels.get(dep, -1) + 1 for dep in built_field.inputs),
                ]
            )
            projections[level][prefix + name] = built_field
            write_levels[prefix + name] = level
            read_levels |= {
                dep: max(read_levels[dep], level) for dep in built_field.inputs
            }
    return [projections[level] for level in sorted(projections)]


def derive_columns(df: DataFrame, *groups: FieldGroup) -> DataFrame:
    """Add the fields in `groups` as columns."""
    for projection in _plan_projections(groups):
        df = df.withColumns(
            {name: built_field.column for name, built_field in projection.items()}
        )
    return df


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Add the dummy `STEP_COLUMN` to start a new generated method, leaving the rows otherwise unchanged.

    Whole-stage codegen fuses a chain of projections into one method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. A generator such as `explode` starts a new method.
    """
    return df.withColumn(STEP_COLUMN, explode(array(lit(True))))


def derive_columns_in_steps(
    df: DataFrame, *groups: FieldGroup, calls_per_step: int = MAX_CALLS_PER_STEP
) -> DataFrame:
    """Add columns like `derive_columns`, with codegen barriers for long expression chains on large inputs."""
    n_calls = calls_per_step // 2
    for projection in _plan_projections(groups):
        columns: dict[str, Column] = {}
        for name, built_field in projection.items():
            if n_calls + built_field.n_calls > calls_per_step:
                df = add_codegen_barrier(df.withColumns(columns) if columns else df)
                columns, n_calls = {}, 0
            columns[name] = built_field.column
            n_calls += built_field.n_calls
        df = df.withColumns(columns)
    return df.drop(STEP_COLUMN)
