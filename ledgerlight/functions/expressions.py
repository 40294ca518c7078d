"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlight import config

MICROS_PER_DAY = 86_400_000_000

# Exact money: a double price with at most four decimals maps back to its decimal exactly.
MONEY = DecimalType(18, config.MONEY_SCALE)
# Sums of money over many rows.
MONEY_SUM = DecimalType(38, config.MONEY_SCALE)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: str | Column) -> Column:
    """Exact decimal of a double amount with at most four decimals."""
    return _c(col).cast(MONEY)


def is_cancellation(invoice_no: str | Column, prefix: str = config.CANCEL_PREFIX) -> Column:
    """1 when the invoice number starts with the (case-sensitive) cancel prefix, else 0."""
    return _c(invoice_no).startswith(prefix).cast("int")


def daypart(ts: str | Column) -> Column:
    """1 for hours 7-11, 2 for hours 12-19, 3 for night and early morning."""
    h = F.hour(_c(ts))
    return F.when(h.between(7, 11), 1).when(h.between(12, 19), 2).otherwise(3)


def weekday(ts: str | Column) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts))


def weekday_label(ts: str | Column) -> Column:
    """Label such as 'Weekday_0_Monday'."""
    return F.format_string("Weekday_%d_%s", weekday(ts), F.date_format(_c(ts), "EEEE"))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Completed 24-hour periods from start to end (23 h 59 min is 0 days).

    Computed on wall-clock microseconds, so it does not depend on the session zone."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def minus_days(ts: str | Column, days: int) -> Column:
    """Timestamp moved back by whole 24-hour days (a 'month' is 30 of them)."""
    return _c(ts) - F.make_dt_interval(F.lit(days))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when den is 0 or either side is null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.coalesce(n / d, F.lit(0.0)))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def one_hot(selector: Column, value: str | Column, key, otherwise=0.0) -> Column:
    """value where selector equals key, else `otherwise`."""
    return F.when(selector == F.lit(key), _c(value)).otherwise(F.lit(otherwise))


def finite_or_zero(col: str | Column) -> Column:
    """Model input: nulls, NaN and infinities become 0."""
    c = _c(col).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def count_upto(values: str | Column, bound: str | Column, size: int = 2**20, below: bool = False) -> Column:
    """How many entries of a sorted array lie at or below ``bound`` (only below it, if asked), found by halving.

    The array has fewer than ``size`` entries, a power of two. A null bound gives 0."""
    steps = F.array(*[F.lit(2**i) for i in reversed(range(size.bit_length() - 1))])

    def further(n: Column, step: Column) -> Column:
        entry = F.get(_c(values), n + step - 1)
        return F.when(entry < _c(bound) if below else entry <= _c(bound), n + step).otherwise(n)

    return F.aggregate(steps, F.lit(0), further)
