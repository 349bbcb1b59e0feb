"""Column expressions: codes, time conversion, rounding, keys and logs."""

from payrisk.functions.columns import (
    DEFAULT_CODE,
    MONEY,
    PAYMENT_CODE,
    SURROGATE_NULL,
    day_of_week,
    default_label,
    epoch_to_ntz,
    is_default,
    is_paid,
    iso_week,
    log1p_pos,
    mean_half_even,
    money,
    month_of,
    month_start,
    nan_to_null,
    ntz_to_epoch,
    round_half_even,
    safe_div,
    surrogate_key,
    zero_div,
)

__all__ = [
    "DEFAULT_CODE",
    "MONEY",
    "PAYMENT_CODE",
    "SURROGATE_NULL",
    "day_of_week",
    "default_label",
    "epoch_to_ntz",
    "is_default",
    "is_paid",
    "iso_week",
    "log1p_pos",
    "mean_half_even",
    "money",
    "month_of",
    "month_start",
    "nan_to_null",
    "ntz_to_epoch",
    "round_half_even",
    "safe_div",
    "surrogate_key",
    "zero_div",
]
