"""Typed CSV and JSON files for exchanging tables with other systems."""

from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.sources import folders

NULL_MARKER = r"\N"

# Every field is quoted, so nulls need a marker. Timestamps are UTC, in 24-hour format with microsecond precision.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "dateFormat": "MM/dd/yyyy",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable (each is read by a single task), so limit the rows per file.
_ROWS_PER_CSV_FILE = 1_000_000


def export(df: DataFrame, path: str, format: str, **options) -> None:
    """Write ``df`` to the directory ``path``. Only a previous export of the same format may be overwritten."""
    spark = df.sparkSession
    if folders.exists(spark, path):
        names = [
            child_path.rpartition("/")[2]
            for child_path in folders.glob_paths(spark, f"{path}/*")
        ]
        allowed_globs = (f"part-*.{format}", "_SUCCESS", "_temporary")
        if not folders.is_folder(spark, path) or not all(
            any(fnmatch(name, glob) for glob in allowed_globs) for name in names
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier {format} export"
            )
    df.write.format(format).options(**options).mode("overwrite").save(path)


def write_typed_csv(df: DataFrame, path: str, *, header: bool = True) -> None:
    """Write ``df`` as quoted CSV, overwriting any previous CSV export at ``path``."""
    export(
        df,
        path,
        "csv",
        header=header,
        lineSep="\n",
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
        **CSV_OPTIONS,
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    header: bool = True,
    trim: bool = False,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with an explicit schema, failing the job on values that don't match their type.

    ``trim`` strips whitespace around values, for manually maintained files. In the string columns
    listed in ``never_null``, the null marker is treated as literal text.
    """
    options = {**CSV_OPTIONS, "header": header, "multiLine": True}
    # Without an explicit format, Spark parses timestamps faster and accepts any fractional-second precision.
    del options["timestampFormat"]
    if trim:
        options |= {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    else:
        options |= {"lineSep": "\n"}
    df = spark.read.schema(schema).options(**options).csv(path)
    return df.fillna(NULL_MARKER, list(never_null)) if never_null else df


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, overwriting any previous JSON export, and read it back."""
    export(df, path, "json", **JSON_OPTIONS)
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)
