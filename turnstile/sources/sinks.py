"""Staged files and published tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


# Stands for a quoted empty field while reading, so that it stays apart from an unquoted empty
# field, which means NULL. A private-use character, which no feed text contains.
_EMPTY_MARK = "\ue000"


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV folder: ISO dates, an empty field for NULL.

    Text is written as it is, blanks included; an empty string is written quoted (``""``) so that
    it reads back as an empty string rather than as NULL.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def typed_load(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a staged CSV folder written by :func:`csv_sink`.

    Text may hold line breaks, so its files can't be split; a declared schema without text lets them be.

    With a schema, the header must name exactly the schema's columns in order, otherwise the
    load fails instead of binding columns by position. Without one, types are inferred.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", schema is None or any(isinstance(f.dataType, StringType) for f in schema))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
            if t == "string"
            else F.col(c)
            for c, t in df.dtypes
        ]
    )


def table_overwrite(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create or wholly replace a Parquet table, so a rerun never appends rows."""
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


# Rows per written file; a task whose range holds more writes several files, each still a
# disjoint slice of the sorted range.
MAX_RECORDS_PER_FILE = 5_000_000


def clustered(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``cols``.

    Written out, each file then holds a disjoint, sorted key range, so Parquet min/max statistics
    let readers that filter on the leading columns skip whole files and row groups. Without a
    partition count, adaptive execution merges small neighbouring ranges, which keeps them
    ordered.
    """
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def clustered_write(
    df: DataFrame,
    name: str,
    cols: Sequence[str],
    path: str | None = None,
    partitions: int | None = None,
) -> None:
    """Replace a table with rows clustered by ``cols`` (see :func:`clustered`)."""
    table_overwrite(clustered(df, cols, partitions), name, path)


def swap_in_table(df: DataFrame, name: str, root: str) -> str:
    """Replace table ``name`` whole by writing ``df`` to a new folder under ``root`` and repointing.

    Readers of the table keep reading the complete previous version until the catalog entry is
    switched, so a table is never overwritten while it is being read, and a write that stops half
    way leaves the published table untouched. Earlier versions stay in place for their readers;
    removing them is a retention decision for the operator. Returns the new version's folder.
    """
    version = write_version(df, root)
    point_table(df.sparkSession, name, version)
    return version


def write_version(df: DataFrame, root: str, name: str | None = None) -> str:
    """Write ``df`` to a new folder under ``root``, by default with a name of its own; returns the folder."""
    version = f"{root.rstrip('/')}/{name or uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(version)
    return version


def point_table(spark: SparkSession, name: str, version: str) -> None:
    """Let table ``name`` read the folder ``version``, creating the table if need be."""
    written = spark.read.parquet(version).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == written:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=version, source="parquet")


def partitioned_write(
    df: DataFrame, path: str, cols: Sequence[str], spread_by: Sequence[str] = ()
) -> None:
    """Replace a Parquet folder with one sub-folder per value of ``cols``.

    Rows are range-partitioned on ``cols`` followed by ``spread_by``: each task then writes into
    one or two partition folders instead of a small file into every one, while a large partition
    value (a busy year) is still split over many tasks by the finer columns.
    """
    (
        df.repartitionByRange(*cols, *spread_by)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*cols)
        .parquet(path)
    )
