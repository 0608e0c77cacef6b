"""Column expressions and small DataFrame helpers shared by the operators."""

from dbvitals.functions.exprs import (
    CURRENT_SNAPSHOT,
    as_decimal_text,
    div_half_up,
    fingerprint,
    global_row_number,
    latest_snapshot,
    mean_at_least,
    pct_half_up,
    readable_size,
    timestamp_text,
    top_k,
    unique_executions,
)

__all__ = [
    "CURRENT_SNAPSHOT",
    "as_decimal_text",
    "div_half_up",
    "fingerprint",
    "global_row_number",
    "latest_snapshot",
    "mean_at_least",
    "pct_half_up",
    "readable_size",
    "timestamp_text",
    "top_k",
    "unique_executions",
]
