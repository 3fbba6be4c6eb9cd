"""Column names and types of the warehouse's inputs and outputs."""

from pyspark.sql import types as T

# The 18 columns of the tracker snapshot, in table order, with their types.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_no", T.LongType()),
        T.StructField("Company", T.StringType()),
        T.StructField("Location_HQ", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Continent", T.StringType()),
        T.StructField("Laid_Off", T.DoubleType()),
        T.StructField("Date_layoffs", T.StringType()),
        T.StructField("Percentage", T.DoubleType()),
        T.StructField("Company_Size_before_Layoffs", T.LongType()),
        T.StructField("Company_Size_after_layoffs", T.LongType()),
        T.StructField("Industry", T.StringType()),
        T.StructField("Stage", T.StringType()),
        T.StructField("Money_Raised_in__mil", T.DoubleType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Date_added", T.TimestampNTZType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Exact headcount, percentage and funds.
MEASURE = T.DecimalType(18, 4)
MEASURE_COLUMNS = ["Laid_Off", "Percentage", "Money_Raised_in__mil"]

# Coordinates used as join keys in the location dimension.
COORDINATE = T.DecimalType(18, 7)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, MEASURE)
        if f.name in MEASURE_COLUMNS
        else T.StructField(f.name, T.DateType())
        if f.name == "Date_layoffs"
        else f
        for f in EVENT_SCHEMA.fields
    ]
)

# Bronze column -> snake-case staging/silver name, in staging order.
STAGING_NAMES = [
    ("Company", "company_name"),
    ("Location_HQ", "location_hq"),
    ("Country", "country"),
    ("Continent", "continent"),
    ("Laid_Off", "laid_off_count"),
    ("Date_layoffs", "date_layoffs"),
    ("Percentage", "layoff_percentage"),
    ("Company_Size_before_Layoffs", "size_before"),
    ("Company_Size_after_layoffs", "size_after"),
    ("Industry", "industry"),
    ("Stage", "funding_stage"),
    ("Money_Raised_in__mil", "funds_raised_mil"),
    ("Year", "layoff_year"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
]

# Columns of a delivered feed line.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Parsed feed rows: where the line came from, then the 18 event columns.
FEED_ROW_SCHEMA = T.StructType(FEED_LINE_SCHEMA.fields[:2] + EVENT_SCHEMA.fields)

MART_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("industry", T.StringType()),
        T.StructField("region_scope", T.StringType()),
        T.StructField("total_companies_impacted", T.LongType()),
        T.StructField("total_layoffs", T.DecimalType(28, 4)),
    ]
)
