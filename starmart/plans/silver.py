"""Staging and silver: snake-case names and standardized categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import group_stage, normalize_industry
from starmart.schema import STAGING_NAMES


def staging(bronze: DataFrame) -> DataFrame:
    """The 15 analysis columns of bronze under snake-case names, values unchanged."""
    return bronze.select(*[F.col(raw).alias(name) for raw, name in STAGING_NAMES])


def staging_view_sql(bronze_table: str) -> str:
    """The staging projection as SQL over a stored bronze table, for a catalog view."""
    cols = ", ".join(f"`{raw}` AS `{name}`" for raw, name in STAGING_NAMES)
    return f"SELECT {cols} FROM {bronze_table}"


def silver(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Staging columns plus ``industry_clean`` and ``stage_group``; raw labels stay. Columns in ``carry`` come first."""
    return bronze.select(*carry, *[F.col(raw).alias(name) for raw, name in STAGING_NAMES]).select(
        "*",
        normalize_industry("industry").alias("industry_clean"),
        group_stage("funding_stage").alias("stage_group"),
    )


# Reference SQL of later tables reads silver as a stored table of this name.
SILVER_ROWS_SQL = "SELECT * FROM layoffs_standardized"
