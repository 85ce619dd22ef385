"""Column names, table schemas and serving-table limits of the case feed.

The feed is a daily report per date and place, where a place is a three-level
hierarchy (country, first-level and second-level subdivision) with coordinates.
Every operator takes column names from here, so a feed with other names can be
renamed once on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns used by the operators.
ID = "id"
UPDATED = "updated"
COUNTRY = "country_region"
ADMIN1 = "admin_region_1"
ADMIN2 = "admin_region_2"
LATITUDE = "latitude"
LONGITUDE = "longitude"
CONFIRMED_CHANGE = "confirmed_change"
DEATHS_CHANGE = "deaths_change"
LOAD_TIME = "load_time"

PLACE_LEVELS = (COUNTRY, ADMIN1, ADMIN2)

# The marker the feed uses for world-total rows; compared case-sensitively.
WORLD_TOTAL_MARKER = "Worldwide"

# Separator between the place levels of a region label, e.g. "Valdoria, North, Port".
LABEL_SEPARATOR = ", "

# Order of the cleaned daily table inside each file.
DAILY_SORT_KEYS = (UPDATED, COUNTRY, ADMIN1, ADMIN2)

# Largest number of rows written into one Parquet file of the daily table.
MAX_ROWS_PER_FILE = 262_144

# Largest value of a 32-bit signed integer column in the serving tables.
INT32_MAX = 2_147_483_647

# Width limits of the serving tables' text columns, in characters.
REGION_MAX_CHARS = 128
COUNTRY_MAX_CHARS = 32

# float(10,6) coordinate columns hold at most four integer digits.
COORDINATE_LIMIT = 9999.999999

# Severity band cuts of the map panels: a total reaching a cut moves up one band.
CONFIRMED_BAND_CUTS = (100, 1000, 5000, 10000)
DEATH_BAND_CUTS = (10, 100, 500, 1000)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("updated", T.DateType()),
        T.StructField("confirmed", T.IntegerType()),
        T.StructField("confirmed_change", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("deaths_change", T.IntegerType()),
        T.StructField("recovered", T.IntegerType()),
        T.StructField("recovered_change", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("admin_region_1", T.StringType()),
        T.StructField("iso_subdivision", T.StringType()),
        T.StructField("admin_region_2", T.StringType()),
        T.StructField("load_time", T.TimestampNTZType()),
    ]
)

FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

REGIONAL_SERVING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("updated", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("death", T.IntegerType()),
        T.StructField("confirmed", T.IntegerType()),
    ]
)

COUNTRY_SERVING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("updated", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("death", T.IntegerType()),
        T.StructField("confirmed", T.IntegerType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("checked_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("last_modified_header", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("transfer_ok", T.BooleanType()),
    ]
)
