"""Completion records, which tell downstream jobs that a load has been processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import to_utc_timestamp_ntz
from shelfgap.functions.text import is_full_match

# The layer name that downstream jobs use to identify the mart.
LAYER = "infomart"

_TIMESTAMP_PATTERN = (
    "(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})"
)


def parse_marker_time(marker_path: Column) -> Column:
    """Parse the timestamp in a marker file name such as ``sales_20240102003015_end.txt``; null if missing or invalid.

    A truncated or missing time of day is padded with zeros.
    """
    name_parts = F.split(F.substring_index(marker_path, "/", -1), "_")
    compact_ts = F.left(
        F.concat(F.try_element_at(name_parts, F.lit(-2)), F.lit("000000")), F.lit(14)
    )
    iso_ts = F.regexp_replace(compact_ts, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        is_full_match(compact_ts, _TIMESTAMP_PATTERN), iso_ts.try_cast("timestamp_ntz")
    )


def _format_batch_time(timestamp: Column) -> list[Column]:
    """Format ``timestamp`` as both yyyyMMddHHmmss and MM/dd/yyyy HH:mm:ss.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    digits = F.left(F.translate(timestamp.cast("string"), "-: ", ""), F.lit(14))
    return [
        digits.alias("batch_ts"),
        F.regexp_replace(digits, _TIMESTAMP_PATTERN, "$2/$3/$1 $4:$5:$6").alias(
            "batch_time"
        ),
    ]


def arrival_manifest(markers: DataFrame) -> DataFrame:
    """Build one record per distinct ``marker_path``, deriving the tenant from its top-level directory."""
    path = F.col("marker_path")
    tenant = F.translate(F.substring_index(path, "/", 1), "-", "_")
    return (
        markers.select(path)
        .dropna()
        .distinct()
        .select(
            path,
            F.lit(LAYER).alias("layer"),
            tenant.alias("tenant"),
            *_format_batch_time(parse_marker_time(path)),
        )
    )


def completion_records(load_log: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Build one record per tenant for the load at its ``watermark``, using the marker timestamp or else ``load_ts``."""
    return (
        load_log.join(
            watermarks.withColumnRenamed("watermark", "load_ts"),
            ["tenant", "load_ts"],
            "left_semi",
        )
        .groupBy("tenant", "load_ts")
        .agg(F.max(parse_marker_time(F.col("marker_path"))).alias("announced"))
        .select(
            "tenant",
            F.lit(LAYER).alias("layer"),
            *_format_batch_time(
                F.coalesce("announced", to_utc_timestamp_ntz(F.col("load_ts")))
            ),
        )
    )
