"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty tiers that mark a repeat guest: exact labels, case and padding matter.
REPEAT_TIERS = ("2 СЕЗОНА", "3 СЕЗОНА", "4 СЕЗОНА")

# Label of the bucket for services without a category.
DEFAULT_CATEGORY = "Без категории"

# Unicode white space at either end of a text (Java's Unicode White_Space class).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; 0 when the divisor is 0 or NULL.

    Not clamped to [0, 1]. Adding 0.0 turns a negative zero into 0.0.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(ratio, F.lit(0.0)) + F.lit(0.0)


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def stay_days(created_at: Column, checkin_date: Column) -> Column:
    """Calendar days from arrival to the date of check-out; negative stays are kept."""
    return F.datediff(F.to_date(created_at), checkin_date)


def is_repeat_guest(loyalty_level: Column, tiers: tuple[str, ...] = REPEAT_TIERS) -> Column:
    """True for an exact repeat tier label, false otherwise (NULL included)."""
    return F.coalesce(loyalty_level.isin(*tiers), F.lit(False))


def strip_text(c: Column) -> Column:
    """Remove Unicode white space (tabs and no-break spaces too) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def category_key(service_type: Column, default: str = DEFAULT_CATEGORY) -> Column:
    """Grouping key of a service category: the raw text, NULL taken as the default label."""
    return F.coalesce(service_type, F.lit(default))


def category_label(key: Column, default: str = DEFAULT_CATEGORY) -> Column:
    """Display label of a category key: stripped, the default label when nothing is left."""
    return F.coalesce(F.nullif(strip_text(key), F.lit("")), F.lit(default))


def money(c: Column) -> Column:
    """Money as a double for output."""
    return c.cast("double")
