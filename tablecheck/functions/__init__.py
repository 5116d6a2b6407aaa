"""Column functions used by rules and preparation steps (all JVM-side)."""

from tablecheck.functions.columns import (
    SENTINEL,
    as_text,
    decimal_text,
    elapsed_days,
    floor_days,
    iso_date_shape,
    is_blank,
    is_near_sentinel,
    is_sentinel,
    micros_between,
    nan_to_null,
    row_total,
    term_days,
    timestamp_text,
)

__all__ = [
    "SENTINEL", "as_text", "decimal_text", "elapsed_days", "floor_days", "iso_date_shape",
    "is_blank",
    "is_near_sentinel", "is_sentinel", "micros_between", "nan_to_null", "row_total",
    "term_days", "timestamp_text",
]
