"""Banking business rules as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: the lowest age of each band and its label, highest first.
# Age 65 is already "65+", so the "56-65" band ends at 64.
AGE_BANDS: Sequence[tuple[int, str]] = (
    (65, "65+"),
    (56, "56-65"),
    (46, "46-55"),
    (36, "36-45"),
    (26, "26-35"),
    (18, "18-25"),
)

# How each transaction type moves a balance. Fees and reversals are valid
# types but leave the live balance alone.
BALANCE_SIGNS: Mapping[str, int] = {"DEBIT": -1, "CREDIT": 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(dob: Column | str, as_of: Column) -> Column:
    """Whole years as ``floor(days / 365.25)``; can be a year low on a birthday."""
    return F.floor(F.datediff(as_of, _col(dob)) / F.lit(365.25))


def age_band(age: Column, bands: Sequence[tuple[int, str]] = AGE_BANDS) -> Column:
    """Label of the highest band whose lower bound the age reaches; else NULL."""
    expr = None
    for low, label in bands:
        expr = (F.when(age >= low, F.lit(label)) if expr is None
                else expr.when(age >= low, F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def signed_amount(
    tx_type: Column | str,
    amount: Column | str,
    signs: Mapping[str, int] = BALANCE_SIGNS,
) -> Column:
    """Amount with the sign its type moves a balance by; 0 for other types and
    for a NULL amount. Types match exactly."""
    tx_type, amount = _col(tx_type), _col(amount)
    expr = None
    for name, sign in signs.items():
        value = amount if sign > 0 else -amount
        cond = tx_type == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr, F.lit(0)) if expr is not None else F.lit(0)
