"""Writers: whole-table replacement, partitioned tables, marts and exports.

Every write replaces its target; nothing is appended in place. Tables are
registered in the catalog with an explicit location inside the layout, so a
table's files always sit where the layout says, whatever database it is in.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from pitwall.layout import Layout
from pitwall.session import list_in_few_tasks


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it is missing, optionally at a location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def clustered(df: DataFrame, partition_by: list[str] | None,
              spread: list[str] | None = None) -> DataFrame:
    """Rows of one output partition gathered in few tasks before a partitioned write.

    Without this every task writes a file into every partition it holds rows
    for. ``spread`` adds columns to the hash so that one large partition (a
    bulk delivery) is still written by many tasks.
    """
    if not partition_by:
        return df
    return df.repartition(*partition_by, *(spread or []))


#: Writer options for tables with very many small files. On local disks no checksum files are written beside the data:
#: a process starts for each file there to set its permissions, and with checksums four of them for one data file.
MANY_FILES = {"partitionOverwriteMode": "static", "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
              "fs.file.impl.disable.cache": "true"}


#: Writer option: whether a finished write leaves a file ``_SUCCESS``.
SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def one_file_each(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` gathered in one task, for tables with very many small partitions.

    Opening files takes longer there than writing rows, so the tasks are not merged by their size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain folder name if it lies on a local disk, or one mounted like it on all machines; else None."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(folder).toUri().getPath() if files.getUri().getScheme() == "file" else None


def write_partitions(df: DataFrame, path: str, partition_by: list[str], table_format: str = "parquet") -> None:
    """Replace the files at ``path``, with a folder for each of very many small partitions.

    For each new folder on a local disk Hadoop starts a process that sets its permissions, which takes far longer than
    writing the rows. Tasks write Parquet files there themselves. ``_SUCCESS`` appears when all are written.
    """
    dealt, folder = one_file_each(df, *partition_by), local_folder(df.sparkSession, path)
    numbers = all(isinstance(df.schema[c].dataType, IntegralType) for c in partition_by)  # they need no escaping in folder names
    if folder is None or not numbers or table_format.lower() != "parquet":
        dealt.write.mode("overwrite").format(table_format).options(**MANY_FILES).partitionBy(*partition_by).save(path)
        return

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def rows() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        # Readers skip names with a leading dot, so they never see the unfinished file of a task that runs twice.
        attempt, task, written = uuid.uuid4().hex, TaskContext.get().partitionId(), []
        parts = ds.partitioning(pa.schema([first.schema.field(c) for c in partition_by]), flavor="hive")
        ds.write_dataset(rows(), folder, schema=first.schema, format="parquet", partitioning=parts, use_threads=False,
                         basename_template=f".{attempt}-{{i}}.parquet", existing_data_behavior="overwrite_or_ignore",
                         max_partitions=2**31 - 1, max_open_files=32, file_visitor=lambda file: written.append(file.path))
        for name in written:
            os.replace(name, re.sub(rf"\.{attempt}-(\d+)\.parquet$", rf"part-{task:05d}-\1.parquet", name))
        yield from ()

    nothing = df.sparkSession.createDataFrame([], df.schema).write.options(**MANY_FILES).partitionBy(*partition_by)
    nothing.mode("overwrite").option(SUCCESS_FILE, "false").parquet(path)
    dealt.sortWithinPartitions(*partition_by).mapInArrow(write, "done int").count()
    nothing.mode("append").option(SUCCESS_FILE, "true").parquet(path)


def sink_table_overwrite(df: DataFrame, name: str, path: str, table_format: str = "parquet",
                         partition_by: list[str] | None = None) -> None:
    """Replace a catalog table in full, files at ``path``.

    With ``partition_by`` every partition is replaced, so partitions that are
    absent from the new data disappear. The catalog then holds the partition
    columns only; the partitions themselves are found from their folders.
    """
    if not partition_by:
        df.write.mode("overwrite").format(table_format).option("path", path).saveAsTable(name)
        return
    spark = df.sparkSession
    list_in_few_tasks(spark)
    fields = sorted(df.schema.fields, key=lambda f: partition_by.index(f.name) if f.name in partition_by else -1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    # Listing each partition in the catalog takes longer than writing it. The setting holds for this session alone.
    catalog = spark.newSession()
    list_in_few_tasks(catalog)
    catalog.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    # The catalog has the table only while its files are complete.
    catalog.sql(f"DROP TABLE IF EXISTS {name}")
    write_partitions(df, path, partition_by, table_format)
    catalog.sql(f"CREATE TABLE {name} ({columns}) USING {table_format} "
                f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{path}'")


def write_processed(spark: SparkSession, df: DataFrame, layout: Layout, name: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace processed table ``name`` and return it as stored."""
    create_database(spark, layout.processed_db, layout.processed)
    qualified = f"`{layout.processed_db}`.`{name}`"
    sink_table_overwrite(df, qualified, layout.processed_path(name), layout.table_format,
                         partition_by)
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def write_presentation_table(spark: SparkSession, df: DataFrame, layout: Layout,
                             name: str) -> DataFrame:
    """Create the presentation database if missing, then replace table ``name``."""
    create_database(spark, layout.presentation_db, layout.presentation)
    qualified = f"`{layout.presentation_db}`.`{name}`"
    sink_table_overwrite(df, qualified, layout.presentation_path(name), layout.table_format)
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet folder that the catalog does not know."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_presentation_folder(spark: SparkSession, df: DataFrame, layout: Layout,
                              name: str) -> DataFrame:
    """Replace presentation folder ``name`` (a bare Parquet dataset) and read it back."""
    path = layout.presentation_path(name)
    sink_parquet(df, path)
    return spark.read.parquet(path)


def sink_csv_single(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Export CSV with a header; with ``single_file`` one data file in the folder.

    A single file means a single writing task, which also runs the last stage
    before it, such as the final sort; only earlier stages run in parallel.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def create_table_as_select(spark: SparkSession, name: str, query: str, path: str,
                           table_format: str = "parquet") -> DataFrame:
    """Store a SQL query's result as a table, replacing an earlier one."""
    sink_table_overwrite(spark.sql(query), name, path, table_format)
    spark.catalog.refreshTable(name)
    return spark.table(name)
