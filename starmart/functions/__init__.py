"""Column-level helpers. Every function maps Columns to a Column and stays JVM-side."""

from starmart.functions.parsing import (
    nan_to_null,
    parse_event_date,
    parse_number,
    parse_timestamp,
    strip_unicode,
)
from starmart.functions.recode import (
    FOCUS_COUNTRY,
    REST_SCOPE,
    group_stage,
    normalize_industry,
    region_scope,
    size_bucket,
)

__all__ = [
    "FOCUS_COUNTRY",
    "REST_SCOPE",
    "group_stage",
    "nan_to_null",
    "normalize_industry",
    "parse_event_date",
    "parse_number",
    "parse_timestamp",
    "region_scope",
    "size_bucket",
    "strip_unicode",
]
