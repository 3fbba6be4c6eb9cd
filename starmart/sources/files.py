"""Headed CSV export and read-back.

Executors write the part files in parallel; nothing passes through the
driver. Quotes are escaped by doubling them and surrounding white space is
kept, so text round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import parse_event_date, parse_number, parse_timestamp

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Quoted fields may hold line breaks. Unquoted empty fields are null and quoted
# ones are empty text: the reader returns this mark, which no text holds, for null.
READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\x01"}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output.

    ``single_file`` coalesces to one part file for tools that need one; leave
    it off for large tables so every executor writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` with the given column types."""
    return spark.read.options(**READ_OPTIONS).schema(schema).option("mode", "FAILFAST").csv(path)


# Field texts a headed input CSV uses for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "null", "NULL", "<NA>", "#N/A")


_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def _typed(name: str, data_type: T.DataType) -> F.Column:
    text = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType)):
        return parse_number(text, data_type).alias(name)
    if isinstance(data_type, T.DateType):
        return parse_event_date(text).alias(name)
    if isinstance(data_type, T.TimestampNTZType):
        exact = F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast(data_type))  # as Spark and others write them
        return F.coalesce(parse_timestamp(text), exact).alias(name)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type).alias(name)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed, quoted UTF-8 CSV input, treating missing-value tokens as null.

    Every field is read as text first, so a dirty value (a number quoted with a
    tab, ``1,200``, an impossible date) becomes null in its column instead of
    failing the read or silently nulling the row. With ``schema`` the named
    columns are converted leniently to its types; columns it does not name stay
    text, and schema columns absent from the file are null.
    """
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    present = raw.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in raw.columns])
    if schema is None:
        return present
    out = [
        _typed(f.name, f.dataType) if f.name in present.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in present.columns if c not in schema.fieldNames()]
    return present.select(*out, *extra)
