"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match labels: goal lines of the over/under targets.
GOAL_LINES = (0.5, 1.5, 2.5, 3.5, 4.5)


def label_name(line: float) -> str:
    """``over_2_5`` for line 2.5 (a dot would read as struct access)."""
    return "over_" + str(line).replace(".", "_")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def strict_int(c) -> Column:
    """A signed base-10 integer after stripping white space, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def day_first_date(c) -> Column:
    """``d/M/yyyy`` with one or two digit day and month and a four-digit year.

    Anything else, including two-digit years and impossible days, is NULL.
    """
    s = col(c)
    return F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "d/M/yyyy"))


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` only, else NULL."""
    s = col(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x.cast("double"))


def finite_or(c, default: float) -> Column:
    return F.coalesce(finite_or_null(c), F.lit(float(default)))


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def ratio(num, den) -> Column:
    """num / den, NULL on a zero divisor (no ANSI error)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def poisson_pmf_terms(lam, max_goals: int = 10) -> list[Column]:
    """``P(X = k)`` for k = 0..max_goals, X ~ Poisson(lam), as plain column expressions.

    Computed in log space, exp(k ln(lam) - lam - ln(k!)), which stays finite
    for very large rates where exp(-lam) * lam^k would be 0 * infinity.  Plain
    arithmetic keeps the whole sum inside whole-stage code generation.
    """
    lam = col(lam)
    out = [F.exp(-lam)]
    log_fact = 0.0
    for k in range(1, max_goals + 1):
        log_fact += math.log(k)
        out.append(F.exp(F.lit(float(k)) * F.log(lam) - lam - F.lit(log_fact)))
    return out


def poisson_pmf_array(lam, max_goals: int = 10) -> Column:
    """``[P(X = 0), ..., P(X = max_goals)]`` as an array column."""
    return F.array(*poisson_pmf_terms(lam, max_goals))


def over_probability(lam_home, lam_away, line: float = 2.5, max_goals: int | None = 10) -> Column:
    """P(home + away > line) for independent Poisson goal counts.

    With ``max_goals`` the sum runs over the 0..max_goals grid of each side, so
    mass beyond the grid counts as under: with T = the grid mass of a side,
    P = T_home T_away - sum over i <= line of P(home = i) P(away <= line - i).
    ``None`` uses the closed form of the Poisson sum (total ~ Poisson(lam_home
    + lam_away)).
    """
    lh, la = col(lam_home), col(lam_away)
    k_max = int(math.floor(line))
    if max_goals is None:
        under = F.lit(0.0)
        for t in poisson_pmf_terms(lh + la, k_max):
            under = under + t
        return F.lit(1.0) - under
    ph = poisson_pmf_terms(lh, max_goals)
    pa = poisson_pmf_terms(la, max_goals)
    total_h, total_a = F.lit(0.0), F.lit(0.0)
    for t in ph:
        total_h = total_h + t
    for t in pa:
        total_a = total_a + t
    cdf_a = []
    acc = F.lit(0.0)
    for t in pa[: k_max + 1]:
        acc = acc + t
        cdf_a.append(acc)
    under_grid = F.lit(0.0)
    for i in range(0, min(k_max, max_goals) + 1):
        j_max = min(k_max - i, max_goals)
        under_grid = under_grid + ph[i] * cdf_a[j_max]
    return total_h * total_a - under_grid


def clip01(c) -> Column:
    return F.least(F.greatest(col(c), F.lit(0.0)), F.lit(1.0))


def tier(conf) -> Column:
    """Confidence tier: (0, 50] Low, (50, 65] Medium, (65, 80] High, above High Very High."""
    c = col(conf)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c <= 50, "Low")
        .when(c <= 65, "Medium")
        .when(c <= 80, "High")
        .otherwise("Very High")
    )
