"""The additive, capped churn-risk rule.

A risk probability starts from a base rate, adds the first matching
adjustment of each rule group and is capped. All constants are decimals so
the score is exact (multiples of 0.05), never a binary float.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RuleGroup = Sequence[tuple[Column, str]]


def additive_score(base: str, rule_groups: Sequence[RuleGroup], cap: str) -> Column:
    """``least(cap, base + sum over groups of the first matching adjustment)``.

    Each group is ``[(condition, adjustment), ...]``; a group with no match
    adds 0. Adjustments are decimal strings such as ``"0.25"`` or ``"-0.15"``.
    A NULL condition counts as no match.
    """
    total = F.lit(Decimal(base))
    for group in rule_groups:
        expr = None
        for cond, adj in group:
            val = F.lit(Decimal(adj))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        total = total + expr.otherwise(F.lit(Decimal("0.00")))
    return F.least(F.lit(Decimal(cap)), total)


def churn_probability(
    contract_type: Column | str = "contract_type",
    tenure_months: Column | str = "tenure_months",
    monthly_charge: Column | str = "monthly_charge",
    autopay_enabled: Column | str = "autopay_enabled",
) -> Column:
    """The project's churn rule as a probability in ``[0, 0.85]``.

    Base 0.15; contract Month-to-Month +0.25 or One Year +0.10; tenure below 6
    +0.25, below 12 +0.15, above 36 -0.15; monthly charge above 100 +0.15;
    no autopay +0.10; capped at 0.85. Matching is exact and case-sensitive.
    """
    c = F.col(contract_type) if isinstance(contract_type, str) else contract_type
    t = F.col(tenure_months) if isinstance(tenure_months, str) else tenure_months
    m = F.col(monthly_charge) if isinstance(monthly_charge, str) else monthly_charge
    a = F.col(autopay_enabled) if isinstance(autopay_enabled, str) else autopay_enabled
    return additive_score(
        "0.15",
        [
            [(c == "Month-to-Month", "0.25"), (c == "One Year", "0.10")],
            [(t < 6, "0.25"), (t < 12, "0.15"), (t > 36, "-0.15")],
            [(m > 100, "0.15")],
            [(~a, "0.10")],
        ],
        "0.85",
    )


def churn_score(**columns: Column | str) -> Column:
    """``100 * churn_probability`` as decimal(10,2): a multiple of 5 from 0 to 85."""
    return F.round(churn_probability(**columns) * F.lit(100), 2).cast("decimal(10,2)")
