"""Credit features computed from one application's typed claim list.

Each feature is a Column expression over the ``array<struct>`` claim list (array higher-order
functions), so scoring is a projection: no explode, no shuffle, no Python worker. Sentinels
instead of nulls follow the scoring convention: ``-3`` when the application has no claims,
``-1`` when no claim qualifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.common import bind

NO_CLAIMS = -3
NO_QUALIFYING = -1

# Bank codes whose loans are left out of the disbursed exposure (exact, case-sensitive).
EXCLUDED_BANKS = ("LIZ", "LOM", "MKO", "SUG")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_claims(claims: Column) -> Column:
    return claims.isNull() | (F.size(claims) == 0)


def claim_count_last_days(claims: Column | str, as_of: Column, days: int = 180) -> Column:
    """Distinct claim ids among claims dated less than ``days`` days before ``as_of``.

    Day ``days - 1`` counts and day ``days`` does not; claims after ``as_of`` count too. A null
    claim id counts as one value. ``-3`` when no claim qualifies (never 0).
    """
    claims = _col(claims)
    recent = F.filter(claims, lambda c: c["claim_date"].isNotNull()
                      & (F.datediff(as_of, c["claim_date"]) < days))
    n = F.size(F.array_distinct(F.transform(recent, lambda c: c["claim_id"])))
    return F.coalesce(bind(n, lambda k: F.when(k > 0, k)), F.lit(NO_CLAIMS)).cast("int")


def disbursed_exposure(claims: Column | str,
                       excluded_banks: Sequence[str] = EXCLUDED_BANKS) -> Column:
    """Sum of ``loan_summa`` over disbursed loans (contract_date and loan_summa present) of a
    known bank outside ``excluded_banks``; repeated claims add each time.

    ``-3`` for no claims, ``-1`` when none qualifies; a qualifying total of zero stays 0.0.
    """
    claims = _col(claims)
    banned = F.array(*[F.lit(b) for b in excluded_banks])
    qualifying = F.filter(claims, lambda c: c["contract_date"].isNotNull()
                          & c["loan_summa"].isNotNull() & c["bank"].isNotNull()
                          & ~F.array_contains(banned, c["bank"]))
    summed = bind(qualifying, lambda q: F.when(
        F.size(q) > 0, F.aggregate(q, F.lit(0.0), lambda acc, c: acc + c["loan_summa"])))
    return (F.when(_no_claims(claims), F.lit(float(NO_CLAIMS)))
            .otherwise(F.coalesce(summed, F.lit(float(NO_QUALIFYING)))).cast("double"))


def days_since_last_loan(claims: Column | str, as_of: Column,
                         date_field: str = "claim_date") -> Column:
    """Calendar days from the latest ``date_field`` among claims that have a ``summa`` to
    ``as_of`` (a date or timestamp; its date is used). Negative for later claims.

    ``-3`` for no claims, ``-1`` when no claim has both ``summa`` and the date; null when
    ``as_of`` is null and neither sentinel applies.
    """
    claims = _col(claims)
    dated = F.filter(claims, lambda c: c["summa"].isNotNull() & c[date_field].isNotNull())
    latest = F.array_max(F.transform(dated, lambda c: c[date_field]))
    days = bind(latest, lambda d: F.when(d.isNull(), F.lit(NO_QUALIFYING))
                .otherwise(F.datediff(F.to_date(as_of), d)))
    return F.when(_no_claims(claims), F.lit(NO_CLAIMS)).otherwise(days).cast("int")


def claim_count(claims: Column | str) -> Column:
    """Number of claims in the list; null for a null or empty list (never 0)."""
    claims = _col(claims)
    return F.when(~_no_claims(claims), F.size(claims)).cast("int")
