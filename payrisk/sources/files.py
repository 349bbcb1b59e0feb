"""Readers for the delivered files.

Every reader takes a path and a format. Parquet binds columns by name through
the declared schema. CSV is read as text with its header, checked for the
declared columns, then each column is selected by name and cast, so a file
whose columns come in another order still reads correctly. Lists are JSON text.

The format ``csv`` takes one record a line, so that large files are split over
tasks; a record broken over lines stops the job. ``csv_multiline`` allows line
breaks in quoted fields, and reads each file in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.persist import reuse
from payrisk.sources import schemas


CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


class MissingColumnsError(ValueError):
    """A delivered file lacks columns of its declared schema."""


def _cast_text(col: str, dtype: T.DataType, ts_format: str):
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(ts_format))
    if isinstance(dtype, T.ArrayType):
        return F.from_json(c, dtype)
    return c.cast(dtype)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: list[str] | None = None,
    ts_format: str = CSV_TIMESTAMP,
    multiline: bool = True,
    place: str | None = None,
) -> DataFrame:
    """Read a CSV folder or file with a header, binding columns by header name.

    Spaces inside values are kept, empty fields are NULL and quoted empty ones
    are empty text. A header that lacks one of the ``required`` columns (all
    declared columns by default) raises ``MissingColumnsError``. ``place``
    names a further column with each record's file, block and order in it.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        # whole lines are parsed, so a line with too few fields is never taken for a record
        .option("columnPruning", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    required = [f.name for f in schema.fields] if required is None else required
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"{path}: header lacks {missing}")
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(_cast_text(field.name, field.dataType, ts_format).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if place:
        found = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
        cols.append(F.struct(*found, F.monotonically_increasing_id().alias("row")).alias(place))
    return raw.select(*cols)


def write_csv_folder(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write the rows as a new CSV folder, each file with a header.

    Values read back as they were by :func:`read_csv_by_name`: NULL and empty
    text stay distinct, text keeps its spaces, quotes and line breaks, and
    doubles are written so that they parse to the same double.
    """
    (
        rows.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("compression", compression)
        .csv(path)
    )


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in ("csv", "csv_multiline"):
        required = [f.name for f in schema.fields if f.name != "source_line"]
        return read_csv_by_name(spark, path, schema, required, multiline=fmt == "csv_multiline")
    raise ValueError(f"unsupported format {fmt!r}")


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The payments file as delivered: one row per line, repeats included."""
    return _read(spark, path, schemas.PAYMENTS, fmt)


def read_clients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clients file as delivered, with each line's position in the file.

    The records of a CSV without a ``source_line`` column are numbered in file
    order. The parts of a folder follow each other by name, whatever their
    sizes and the tasks that read them.
    """
    if fmt == "parquet":
        return _read(spark, path, schemas.CLIENTS, fmt)
    required = [f.name for f in schemas.CLIENTS.fields if f.name != "source_line"]
    lines = reuse(read_csv_by_name(spark, path, schemas.CLIENTS, required, multiline=fmt == "csv_multiline", place="_place"))
    # a block's records have successive numbers; one row a block is kept
    blocks = lines.groupBy("_place.file", "_place.block").agg(F.count(F.lit(1)).alias("_n"), F.min("_place.row").alias("_first"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("file").alias("_file"), F.col("block").alias("_block"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = (F.col("_place.file") == F.col("_file")) & (F.col("_place.block") == F.col("_block"))
    numbered = lines.join(F.broadcast(starts), same).withColumn(
        "source_line", F.coalesce("source_line", F.col("_place.row") + F.col("_shift") + 1))
    return numbered.select(*schemas.CLIENTS.fieldNames())


def read_risk_rules(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.RISK_RULES, fmt)


def read_deliveries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.DELIVERIES, fmt)


def read_scheduled(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.SCHEDULED, fmt)


class Tables:
    """The input tables of one delivery folder, one file or folder each, named after the table and its format."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt.removesuffix('_multiline')}")

    def payments(self) -> DataFrame:
        return read_payments(self.spark, self.path("payments"), self.fmt)

    def clients(self) -> DataFrame:
        return read_clients(self.spark, self.path("client_entities"), self.fmt)

    def risk_rules(self) -> DataFrame:
        return read_risk_rules(self.spark, self.path("risk_rules"), self.fmt)

    def deliveries(self) -> DataFrame:
        return read_deliveries(self.spark, self.path("payment_deliveries"), self.fmt)

    def scheduled(self) -> DataFrame:
        return read_scheduled(self.spark, self.path("scheduled_payments"), self.fmt)
