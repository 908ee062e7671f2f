"""Column-level functions: statuses, labels, months, hashes and probabilities."""

from arrears.functions.dates import (
    format_month,
    month_calendar,
    month_index,
    month_key,
    parse_date,
    parse_month,
    yyyymm_to_date,
)
from arrears.functions.hashing import key_uniform
from arrears.functions.probs import argmax_position, floored_log, sigmoid, tail_mass, to_probabilities
from arrears.functions.states import (
    DEFAULT_DLQ,
    NEVER_DEFAULTED,
    adjusted_delinquency,
    clip_state,
    default_distance,
    default_flag,
    default_label,
    months_apart,
    one_hot,
    parse_delinquency,
)

__all__ = [
    "DEFAULT_DLQ",
    "NEVER_DEFAULTED",
    "adjusted_delinquency",
    "argmax_position",
    "clip_state",
    "default_distance",
    "default_flag",
    "default_label",
    "floored_log",
    "format_month",
    "key_uniform",
    "month_calendar",
    "month_index",
    "month_key",
    "months_apart",
    "one_hot",
    "parse_date",
    "parse_delinquency",
    "parse_month",
    "sigmoid",
    "tail_mass",
    "to_probabilities",
    "yyyymm_to_date",
]
