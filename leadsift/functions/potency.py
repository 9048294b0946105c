"""Number parsing, potency transforms and activity labels as column expressions.

NaN never leaves these helpers: Spark orders NaN above every number
(``NaN >= 10000`` is true), so parsed numbers that are NaN become NULL and
every label rule spells out its NULL branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form, nothing else (no comparators,
# words, thousands separators, NaN or infinity).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Concentration cut-offs in nM and potency cut-offs in pIC50 units.
ACTIVE_NM = 1000.0
INACTIVE_NM = 10000.0
ACTIVE_PIC50 = 6.0
INACTIVE_PIC50 = 5.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: str | Column) -> Column:
    """Remove leading and trailing white space, no-break and other Unicode spaces included."""
    return F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def parse_number(c: str | Column) -> Column:
    """Text to double: outer white space removed, plain or exponent form; else NULL."""
    s = strip_outer(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def pic50_from_nm(v: str | Column) -> Column:
    """pIC50 = -log10(v * 1e-9); 1000 nM gives 6.0 and 10000 nM 5.0 exactly."""
    return -F.log10(col_of(v) * F.lit(1e-9))


def pic50_with_units(v: str | Column, units: str | Column) -> Column:
    """Potency from a value and its unit: nM and nanomolar 9 - log10(v), uM and micromolar 6 - log10(v).

    A value that is NULL, NaN or <= 0, or any other unit, gives NULL.
    """
    v = nan_to_null(v)
    u = F.lower(col_of(units))
    return (
        F.when(v <= 0, None)
        .when(u.isin("nm", "nanomolar"), F.lit(9.0) - F.log10(v))
        .when(u.isin("um", "micromolar"), F.lit(6.0) - F.log10(v))
    )


def ic50_nm_from_pic50(p: str | Column) -> Column:
    """IC50 in nM from pIC50: 10^(9 - p)."""
    return F.pow(F.lit(10.0), F.lit(9.0) - col_of(p))


def label_by_value(v: str | Column, inactive_at: float = INACTIVE_NM, active_at: float = ACTIVE_NM) -> Column:
    """>= inactive_at 'inactive', <= active_at 'active', else (NULL too) 'intermediate'."""
    v = col_of(v)
    return (
        F.when(v >= inactive_at, F.lit("inactive"))
        .when(v <= active_at, F.lit("active"))
        .otherwise(F.lit("intermediate"))
    )


def label_by_potency(p: str | Column, active_at: float = ACTIVE_PIC50, inactive_below: float = INACTIVE_PIC50) -> Column:
    """NULL 'unknown', >= active_at 'active', < inactive_below 'inactive', else 'intermediate'."""
    p = col_of(p)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("unknown"))
        .when(p >= active_at, F.lit("active"))
        .when(p < inactive_below, F.lit("inactive"))
        .otherwise(F.lit("intermediate"))
    )


def is_active(p: str | Column, active_at: float = ACTIVE_PIC50) -> Column:
    """1 when potency >= active_at, else 0 (NULL and NaN give 0)."""
    p = nan_to_null(p)
    return F.coalesce(p >= active_at, F.lit(False)).cast("int")


def collapse_label(c: str | Column) -> Column:
    """Three classes to two: 'intermediate' becomes 'inactive', other values stay."""
    c = col_of(c)
    return F.when(c == "intermediate", F.lit("inactive")).otherwise(c)


def threshold_class(prob: str | Column, threshold: float = 0.5) -> Column:
    """'active' when prob >= threshold, 'inactive' below, NULL for NULL."""
    prob = col_of(prob)
    return F.when(prob >= threshold, F.lit("active")).when(prob < threshold, F.lit("inactive"))
