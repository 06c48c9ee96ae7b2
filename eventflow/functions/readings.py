"""Column rules for sensor readings: validity, reject reasons and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_reading(id_col: str = "id", ts_col: str = "ts_ms",
                  value_col: str = "temperature") -> Column:
    """True for a usable reading: id, event time and a real (non-NaN) temperature."""
    return (F.col(id_col).isNotNull() & F.col(ts_col).isNotNull()
            & F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))


def reject_reason(id_col: str = "id", ts_col: str = "ts_ms",
                  value_col: str = "temperature") -> Column:
    """The first rule a reading breaks, or null when it is valid.

    Sentinel values, odd id spelling and redelivered readings are valid: they are
    real rows the jobs must see, not malformed ones.
    """
    return (F.when(F.col(id_col).isNull(), F.lit("null_id"))
            .when(F.col(ts_col).isNull(), F.lit("null_ts"))
            .when(F.col(value_col).isNull(), F.lit("null_temperature"))
            .when(F.isnan(F.col(value_col)), F.lit("nan_temperature")))


def fahrenheit_to_celsius(value: Column) -> Column:
    """(t - 32) * (5.0 / 9.0) in doubles, in that order of operations."""
    return (value - F.lit(32.0)) * (F.lit(5.0) / F.lit(9.0))
