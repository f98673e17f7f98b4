"""Column expressions shared by the operators: all built-in Spark functions."""

from riskfold.functions.numeric import nan_to_null, round_half_even, safe_divide
from riskfold.functions.dates import days_since_month, days_since_date, month_start
from riskfold.functions.codes import encode_overdue_status, recode_label, age_from_id
from riskfold.functions.hashing import seeded_hash

__all__ = [
    "nan_to_null", "round_half_even", "safe_divide",
    "days_since_month", "days_since_date", "month_start",
    "encode_overdue_status", "recode_label", "age_from_id",
    "seeded_hash",
]
