"""Data quality errors, as distinct from invalid-argument errors."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint required by the job or requested by the caller."""


def require_no_rows(violations_df: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a sample row if ``violations_df`` is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise ConstraintViolation(f"{message}; for example {sample_row.asDict()}")
