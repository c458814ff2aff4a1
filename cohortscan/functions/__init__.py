"""Column expressions shared by the operators: periods, text folding and record predicates."""

from cohortscan.functions.dates import in_period, month_start, period_start
from cohortscan.functions.predicates import band_label, in_bands, is_consultation
from cohortscan.functions.text import fold_key, codeset_name

__all__ = [
    "in_period",
    "month_start",
    "period_start",
    "band_label",
    "in_bands",
    "is_consultation",
    "fold_key",
    "codeset_name",
]
