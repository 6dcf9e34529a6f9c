"""Typed values from page text: names, ranks, dates, numbers and spreads.

All are plain column expressions so they stay inside whole-stage code
generation and can be pushed around freely by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.html import once, ustrip
from courtside.functions.memo import reused


@reused
def nonblank(c: Column) -> Column:
    """NULL for NULL or blank text, else the text itself."""
    return once(c, lambda x: F.when(ustrip(x) != "", x))


@reused
def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """``regexp_extract`` that gives NULL, not ``''``, when nothing matches."""
    return once(c, lambda x: F.when(x.rlike(pattern), F.regexp_extract(x, pattern, group)))


@reused
def to_int(c: Column) -> Column:
    """Integer from text of optional sign and digits only; NULL for other text and what an int cannot hold."""
    return once(ustrip(c), lambda x: F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast("int")))


@reused
def to_double(c: Column) -> Column:
    """Double from decimal text only (no ``1d``, ``nan`` or ``inf``), else NULL."""
    return once(ustrip(c), lambda x: F.when(x.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), x.cast("double")))


@reused
def clean_team_name(c: Column) -> Column:
    """Drop every ``(digits)`` seed with the white space before it, then trim.

    ``Alder (7)`` becomes ``Alder``; ``Miami (FL)`` is unchanged; NULL stays NULL.
    """
    return ustrip(F.regexp_replace(c, r"(?U)\s*\(\d+\)", ""))


@reused
def clean_rank(c: Column) -> Column:
    """Rank text for storage: NULL, blank, ``nan`` and ``None`` become ``NR``."""
    return once(ustrip(c), lambda x: F.when(x.isNull() | (x == "") | x.isin("nan", "None"), F.lit("NR")).otherwise(x))


@reused
def season_start(d: Column) -> Column:
    """Year a season starts: the date's year from July on, else the year before."""
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)


@reused
def stat_value(c: Column) -> Column:
    """Stat text to a number: ``38.2%`` is 38.2, ``14`` is 14.0; ``--`` is NULL."""
    return to_double(F.regexp_replace(c, "%", ""))


@reused
def league_of(url: Column) -> Column:
    """League number from the ``lg=`` query parameter of a page address."""
    return F.regexp_extract(url, r"[?&]lg=(\d+)", 1).try_cast("int")


# Rational approximation of the standard normal quantile (P. J. Acklam, 2003),
# relative error below 1.2e-9 on (0, 1): central-region numerator (A) and
# denominator (B), tail numerator (C) and denominator (D) coefficients.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00]
_P_LOW = 0.02425


def _horner(coeffs: list[float], x: Column, tail: float | None = None) -> Column:
    acc: Column = F.lit(coeffs[0])
    for k in coeffs[1:]:
        acc = acc * x + F.lit(k)
    if tail is not None:
        acc = acc * x + F.lit(tail)
    return acc


@reused
def probit(p: Column) -> Column:
    """Standard normal quantile of ``p`` for 0 < p < 1, NULL outside."""
    q_mid = p - F.lit(0.5)
    r = q_mid * q_mid
    mid = _horner(_A, r) * q_mid / _horner(_B, r, 1.0)
    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lo = _horner(_C, q_lo) / _horner(_D, q_lo, 1.0)
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    hi = F.lit(0.0) - _horner(_C, q_hi) / _horner(_D, q_hi, 1.0)
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p < _P_LOW, lo)
        .when(p <= 1 - _P_LOW, mid)
        .otherwise(hi)
    )


# Scale that turns a normal quantile of the win probability into points.
SPREAD_SCALE = 11.06
# Above this win probability the predicted margin is used as the spread.
SPREAD_PROB_CUTOFF = 0.97


@reused
def win_fraction(win_probability: Column) -> Column:
    """``'75%'`` or ``'99.7%'`` as a fraction (0.75, 0.997); NULL otherwise."""
    return to_double(F.regexp_replace(win_probability, "%$", "")) / F.lit(100.0)


@reused
def implied_spread(win_probability: Column, predicted_score: Column) -> Column:
    """Underdog's spread ``s``; the favourite's is ``0.0 - s``.

    ``s`` is ``11.06 × probit(p)`` for p ≤ 0.97, else the predicted margin
    ``a - b`` of ``'a-b'``. NULL without a probability, at 0%, or above the
    cut-off without a predicted score.
    """
    return once(win_fraction(win_probability), lambda p: _spread(p, predicted_score))


def _spread(p: Column, predicted_score: Column) -> Column:
    a = to_int(F.regexp_extract(predicted_score, r"^(\d+)-(\d+)$", 1))
    b = to_int(F.regexp_extract(predicted_score, r"^(\d+)-(\d+)$", 2))
    return (
        F.when(p.isNull() | (p <= 0), F.lit(None).cast("double"))
        .when(p <= SPREAD_PROB_CUTOFF, F.lit(SPREAD_SCALE) * probit(p))
        .otherwise((a - b).cast("double"))
    )


# English month names, January first, for reading printed page dates.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]


@reused
def page_mmdd(heading_text: Column) -> Column:
    """``'for Saturday, January 18th'`` to ``'01-18'``; NULL when unreadable.

    The ordinal suffix is removed only after the day's digits, and the date is
    read inside a leap year so 29 February is valid.
    """
    return once(heading_text, _mmdd)


def _mmdd(heading_text: Column) -> Column:
    pat = r"(?U)for \w+, (\w+) (\d{1,2})[a-z]{2}"
    month = F.regexp_extract(heading_text, pat, 1)
    day = F.regexp_extract(heading_text, pat, 2)
    d = F.try_to_date(F.concat(F.lit("2000 "), month, F.lit(" "), day), "yyyy MMMM d")
    return F.when(heading_text.rlike(pat) & month.isin(*MONTHS), F.date_format(d, "MM-dd"))
