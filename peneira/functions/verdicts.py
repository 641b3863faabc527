"""Data quality grades. Grades are for reporting only and never cause data to be dropped."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from peneira.functions.text import first_match
from peneira.options import Thresholds

# The report status for each grade, ordered from best to worst.
STATUS_BY_GRADE = {
    "STRICT_OK": "SUCCESS",
    "ACCEPT": "SUCCESS",
    "WARN": "SUCCESS_WITH_WARNINGS",
    "BLOCK": "BLOCKED",
}


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def verdict(n_values: Column, n_failed: Column, thresholds: Thresholds) -> Column:
    """Grade a column by its failure rate. Thresholds are inclusive."""
    failure_rate = safe_ratio(n_failed, n_values)
    return (
        when(failure_rate == 0, "STRICT_OK")
        .when(failure_rate <= thresholds.accept_share, "ACCEPT")
        .when(failure_rate <= thresholds.warn_share, "WARN")
        .otherwise("BLOCK")
    )


def report_status(grade: Column) -> Column:
    return first_match(
        (grade == name, status) for name, status in STATUS_BY_GRADE.items()
    )
