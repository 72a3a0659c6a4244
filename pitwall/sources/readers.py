"""Readers for delivered files and stored tables.

Delivered feeds are read with declared schemas only: schema inference costs
an extra pass over the input and its result depends on the data. JSON feeds
are read as text and then cast with ``try_cast``, because the JSON reader
turns a quoted number (``"3"``) into NULL when the field is numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.sources.feeds import DATE_COLUMN, FeedSpec

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def scan_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV with a header line, column types inferred (an extra pass)."""
    return spark.read.options(**CSV_OPTIONS).options(**options).csv(
        path, header=True, inferSchema=True)


def scan_csv_folder(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = False) -> DataFrame:
    """A folder of CSV files; columns are bound to the schema by position."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path, header=header)


def scan_json_ddl(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """JSON Lines with a DDL-string schema."""
    return spark.read.schema(ddl).json(path)


def scan_json_typed(spark: SparkSession, path: str, schema: StructType | str,
                    multiline: bool = False) -> DataFrame:
    """JSON with a ``StructType`` schema; flat or nested records.

    ``multiline`` reads whole documents (an object or an array of objects
    spanning lines); such a file cannot be split, so it scales by file count.
    """
    return spark.read.schema(schema).json(path, multiLine=multiline)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def _cast_to_spec(df: DataFrame, spec: FeedSpec) -> DataFrame:
    cols = []
    for name, dtype in spec.columns:
        if dtype.upper().startswith("STRUCT") or dtype.upper() == "STRING":
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols, F.col(DATE_COLUMN))


def read_feed(spark: SparkSession, raw_root: str, spec: FeedSpec,
              file_date: str | None = None) -> DataFrame:
    """Read one delivered feed with its declared schema.

    All deliveries are read unless ``file_date`` names one; then only that
    dated folder is scanned (partition pruning). A date with no delivery gives
    an empty frame, not an error. ``file_date`` is the delivery folder's date.
    """
    path = f"{raw_root.rstrip('/')}/{spec.name}"
    if spec.fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).schema(spec.ddl()).csv(path, header=spec.header)
        df = df.select(*spec.column_names, DATE_COLUMN)
    else:
        df = _cast_to_spec(scan_json_typed(spark, path, spec.text_ddl(), spec.multiline), spec)
    if file_date is not None:
        df = df.filter(F.col(DATE_COLUMN) == F.lit(file_date))
    return df


def feed_path(raw_root: str, spec: FeedSpec) -> str:
    return f"{raw_root.rstrip('/')}/{spec.name}"
