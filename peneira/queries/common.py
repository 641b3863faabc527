"""Input and output helpers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peneira.functions.types import ColumnType
from peneira.operators.cells import explode_sheet_cells, repartition_sheet_rows
from peneira.operators.lineage import UnitCodes, collect_unit_codes_if_small
from peneira.operators.scaling import repartition_small_input
from peneira.plans.sheet_typing import SheetTyping
from peneira.sinks.stored_table import StoredTable
from peneira.sinks.warehouse import Warehouse
from peneira.sources.tables import read_table
from peneira.workspace import new_temp_path

COLUMN_KEY = ["sheet_id", "pos"]

INVOICE_TABLE = "t_faturamento"
# The locked schema of the invoice report.
INVOICE_SCHEMA = {
    "nota": ColumnType("INTEGER"),
    "cod_cliente": ColumnType("TEXT", is_identifier=True),
    "cnpj_cliente": ColumnType(
        "VARCHAR", varchar_len=14, is_identifier=True, identifier_kind="CNPJ"
    ),
    "cpf_motorista": ColumnType(
        "VARCHAR", varchar_len=11, is_identifier=True, identifier_kind="CPF"
    ),
    "ean": ColumnType(
        "VARCHAR", varchar_len=14, is_identifier=True, identifier_kind="EAN"
    ),
    "produto": ColumnType("VARCHAR", varchar_len=40),
    "quantidade": ColumnType("SMALLINT"),
    "valor_total": ColumnType("NUMERIC", 8, 2),
    "peso_kg": ColumnType("NUMERIC", 9, 3),
    "emissao": ColumnType("DATE"),
    "entrega_em": ColumnType("TIMESTAMP"),
    "bonificado": ColumnType("BOOLEAN"),
    "observacao": ColumnType("TEXT"),
}
INVOICE_FIELDS = tuple(INVOICE_SCHEMA)

_STATE_TABLES = {
    "control": "load_control",
    "anomalies": "anomaly_log",
    "locks": "locked_columns",
    "registry": "column_registry",
}


def invoice_types(*col_names: str) -> dict[str, ColumnType]:
    return {name: INVOICE_SCHEMA[name] for name in col_names}


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines, repartitioning small inputs for jobs that process many columns."""
    return repartition_small_input(
        read_table(spark, data_dir, "invoice_export"), "line_id"
    )


def read_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheets as one row per cell, without cleaning."""
    return explode_sheet_cells(
        repartition_sheet_rows(read_table(spark, data_dir, "raw_rows"))
    )


def read_sheets_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_sheets"), read_table(
        spark, data_dir, "raw_rows"
    )


def read_locks_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "locked_columns"), read_table(
        spark, data_dir, "column_registry"
    )


def build_sheet_typing(spark: SparkSession, data_dir: str) -> SheetTyping:
    """Build a `SheetTyping` from the data directory's sheets, locks and registry."""
    return SheetTyping(
        *read_sheets_and_rows(spark, data_dir),
        *read_locks_and_registry(spark, data_dir)
    )


def unit_codes(spark: SparkSession, data_dir: str) -> UnitCodes:
    return collect_unit_codes_if_small(read_table(spark, data_dir, "unit_codes"))


def create_warehouse(
    spark: SparkSession, data_dir: str, *state_tables: str
) -> Warehouse:
    """Create a warehouse initialized from the given loader state tables in the data directory."""
    state = {
        name: read_table(spark, data_dir, _STATE_TABLES[name]) for name in state_tables
    }
    return Warehouse(spark, new_temp_path(spark, "warehouse")).adopt(**state)


def create_table(
    spark: SparkSession, name: str, key: Sequence[str], schema: str | None = None
) -> StoredTable:
    return StoredTable(spark, new_temp_path(spark, name), key, schema)


def publish_report(report: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Upsert a report into a new table and return the stored rows."""
    table = create_table(report.sparkSession, name, key)
    table.upsert(report)
    return table.read()
