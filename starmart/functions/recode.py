"""Declarative category rules of the warehouse.

The rules are plain value lists so a different tracker can supply its own;
the defaults below are the layoff warehouse's configuration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Industry recode: labels containing this text in any letter case, or equal to
# the target label, become the target label.
FINANCE_FRAGMENT = "finance"
FINANCE_LABEL = "Fintech"
# Exact spellings (including a common typo) recoded to the transport label.
TRANSPORT_SPELLINGS = ("Transportation", "Transportion")
TRANSPORT_LABEL = "Transportation"

# Funding stages per group, compared exactly; unlisted stages become "Other".
STAGE_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Early Stage", ("Seed", "Series A")),
    ("Growth Stage", ("Series B", "Series C", "Series D")),
    ("Late Stage", ("Series E", "Series F", "Series G", "Series H", "Series I", "Series J")),
    ("Mature/Public", ("Post-IPO", "Acquired", "Private Equity", "Subsidiary")),
)
UNKNOWN_STAGE = "Unknown"
OTHER_STAGE = "Other"

# The comparison mart's focus country and the label of everyone else.
FOCUS_COUNTRY = "Indonesia"
REST_SCOPE = "Global"

# Event-size buckets: (label, lower bound inclusive, upper bound exclusive).
SIZE_BUCKETS = (
    ("1-49", 0, 50),
    ("50-99", 50, 100),
    ("100-499", 100, 500),
    ("500-999", 500, 1000),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_industry(c: Column | str) -> Column:
    """First matching rule wins; anything else, null included, passes unchanged."""
    c = _col(c)
    return (
        F.when(c.ilike(f"%{FINANCE_FRAGMENT}%") | (c == FINANCE_LABEL), F.lit(FINANCE_LABEL))
        .when(c.isin(*TRANSPORT_SPELLINGS), F.lit(TRANSPORT_LABEL))
        .otherwise(c)
    )


def group_stage(c: Column | str, groups: Sequence[tuple[str, Sequence[str]]] = STAGE_GROUPS) -> Column:
    """Bucket a funding stage into a group label; never null."""
    c = _col(c)
    expr = None
    for label, members in groups:
        cond = c.isin(*members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    unknown = c.isNull() | (c == UNKNOWN_STAGE)
    expr = F.when(unknown, F.lit(UNKNOWN_STAGE)) if expr is None else expr.when(unknown, F.lit(UNKNOWN_STAGE))
    return expr.otherwise(F.lit(OTHER_STAGE))


def region_scope(c: Column | str, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> Column:
    """The focus label for an exact match, the rest label otherwise (null included)."""
    c = _col(c)
    return F.when(c == focus, F.lit(focus)).otherwise(F.lit(rest))


def size_bucket(c: Column | str) -> Column:
    """Fixed headcount bucket of one event."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit("unknown")).when(c < 0, F.lit("negative")).when(c == 0, F.lit("0"))
    for label, lo, hi in SIZE_BUCKETS:
        expr = expr.when((c >= lo) & (c < hi), F.lit(label))
    return expr.otherwise(F.lit("1000+"))
