"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes as written in the payments file; comparisons are exact, so
# variants such as 'default' or ' PAYMENT' are neither of these.
DEFAULT_CODE = "DEFAULT"
PAYMENT_CODE = "PAYMENT"

# The placeholder the warehouse writes for a NULL part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Money is summed as an exact decimal so that the result does not depend on
# the order in which partitions are combined.
MONEY = "decimal(28,8)"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A NaN double becomes NULL; other values pass unchanged."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def epoch_to_ntz(c) -> Column:
    """Epoch seconds as the zone-less UTC wall time, whatever the session zone."""
    return F.timestamp_add("SECOND", col_or_name(c), _epoch())


def ntz_to_epoch(c) -> Column:
    """A zone-less timestamp as seconds since 1970-01-01 00:00:00."""
    return F.timestamp_diff("SECOND", _epoch(), col_or_name(c))


def is_default(code="payment_code") -> Column:
    """True for a default line; NULL codes give false."""
    return F.coalesce(col_or_name(code) == F.lit(DEFAULT_CODE), F.lit(False))


def is_paid(code="payment_code") -> Column:
    """True for any non-NULL code other than the exact default code."""
    code = col_or_name(code)
    return F.coalesce(code != F.lit(DEFAULT_CODE), F.lit(False))


def default_label(code="payment_code") -> Column:
    return is_default(code).cast("int")


def money(c) -> Column:
    return col_or_name(c).cast(MONEY)


def round_half_even(c, scale: int) -> Column:
    """Half-to-even rounding of the decimal value, returned as double.

    Decimals round exactly; a double rounds its shortest decimal form.
    """
    return F.bround(col_or_name(c), scale).cast("double")


def log1p_pos(c) -> Column:
    """ln(1 + x), NULL when 1 + x is NULL or not positive."""
    arg = col_or_name(c).cast("double") + F.lit(1.0)
    return F.when(arg > 0, F.ln(arg))


def surrogate_key(*cols: str) -> Column:
    """Lower-case hex MD5 of the columns' text joined by '-', NULL as a marker."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def month_of(ts) -> Column:
    return F.month(col_or_name(ts))


def day_of_week(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col_or_name(ts))


def iso_week(ts) -> Column:
    return F.weekofyear(col_or_name(ts))


def month_start(ts) -> Column:
    """First instant of the calendar month, still zone-less."""
    return F.date_trunc("month", col_or_name(ts)).cast("timestamp_ntz")


def safe_div(a, b) -> Column:
    """a / b as double, NULL for a zero or NULL divisor."""
    return F.try_divide(col_or_name(a).cast("double"), col_or_name(b).cast("double"))


def zero_div(a, b) -> Column:
    """a / b as double, 0 for a zero divisor."""
    return F.coalesce(safe_div(a, b), F.lit(0.0))


def _exact_mean(total: Column, count: Column, scale: int) -> Column:
    """total / count in units of the last decimal, from the integer remainder."""
    unit = F.lit(10**8).cast("decimal(38,0)")
    u = (total.cast("decimal(38,8)") * unit).cast("decimal(38,0)")
    d = (count.cast("decimal(38,0)") * F.lit(10 ** (8 - scale)).cast("decimal(38,0)")).cast("decimal(38,0)")
    r = F.pmod(u, d).cast("decimal(38,0)")
    q = ((u - r) / d).cast("decimal(38,0)")
    twice = (r * F.lit(2)).cast("decimal(38,0)")
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2).cast("decimal(38,0)")) == 1))
    return F.when(up, q + F.lit(1)).otherwise(q).cast("decimal(38,0)").cast("double")


def mean_half_even(total, count, scale: int = 2) -> Column:
    """total / count rounded half-to-even at ``scale`` decimals, exactly.

    ``total`` is an exact decimal (at most 8 decimals). Where a division of
    doubles is clearly off a tie, it rounds as the exact quotient does. Only the
    other means are found from the integer remainder, which takes many times
    longer; that formula stands in a lambda, so that it doesn't swell the code
    compiled for all rows. NULL when count is 0 or NULL.
    """
    total, count = col_or_name(total), col_or_name(count)
    near = F.try_divide(total.cast("double") * F.lit(float(10**scale)), count.cast("double"))
    # the three roundings of ``near`` add up to less than 4e-16 of it
    clear = (F.abs(near) < 1e12) & (F.abs(near - F.floor(near) - F.lit(0.5)) > F.lit(1e-15) * (F.abs(near) + F.lit(1.0)))
    pair = F.array(F.struct(total.alias("total"), count.alias("count")))
    exact = F.get(F.transform(pair, lambda x: _exact_mean(x["total"], x["count"], scale)), F.lit(0))
    # adding 0 turns a negative zero into zero
    return F.when(count > 0, F.when(clear, F.rint(near) + F.lit(0.0)).otherwise(exact) / F.lit(float(10**scale)))
