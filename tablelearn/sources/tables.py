"""Line tables with declared schemas.

Every training and scoring job receives raw, headerless text lines. They arrive either as Parquet
tables of lines (``value``, ``file``, ``line_no`` and sometimes an arrival time) or as plain text
files; both are read here with an explicit schema, never by inference, so a changed upstream file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.session import table_path

LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

COLON_LINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)])

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

# Declared schema of each line table, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "rating_lines": LINE_SCHEMA,
    "colon_rating_lines": COLON_LINE_SCHEMA,
    "count_vector_lines": LINE_SCHEMA,
    "regression_lines": LINE_SCHEMA,
    "libsvm_lines": LINE_SCHEMA,
    "qualitative_lines": LINE_SCHEMA,
    "point_lines": LINE_SCHEMA,
    "basket_lines": LINE_SCHEMA,
    "probe_lines": PROBE_SCHEMA,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One named line table of a folder, with its declared schema: ``<name>.parquet`` or, where that is
    missing, the plain text files under ``<name>/``."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or "file" not in SCHEMAS[name].names:
            raise
    return read_text_table(spark, source_dir, name)


def read_text_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The text files under ``<source_dir>/<name>/`` as a line table. ``file`` is the path below that folder,
    so keyed splits stay the same when the folder moves; columns that text can't hold are null."""
    folder = f"{source_dir.rstrip('/')}/{name}"
    return as_table(read_text_lines(spark, folder), folder, name)


def as_table(lines: DataFrame, folder: str, name: str) -> DataFrame:
    """Text lines with the columns of a line table, and ``file`` as the path below ``folder``."""
    root = re.sub(r"^([\w+.-]+:)?(\.{0,2}/)*", "/", folder)
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    lines = lines.withColumn("file", F.regexp_replace(path, rf"^.*?\Q{root}\E/", ""))
    return lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """Read plain text files as a line table: ``value``, ``file`` and ``line_no`` (1-based).

    Large files are split across tasks by the text source, so line numbers are derived, exactly,
    from the splits: the rows of one split are read in order by one task, so a row's position in
    its split is its id minus the smallest id of that split, and the split's first line number is
    the count of lines in the earlier splits of the same file (a running sum over a table with one
    row per split). No file passes through a single task or the driver.

    ``line_sep`` is the line terminator; the default "\n" keeps a carriage return before it as
    part of the line, as the line formats expect. ``None`` uses the text source's default (any of
    \r, \n and \r\n ends a line).
    """
    reader = spark.read.option("recursiveFileLookup", True)
    reader = reader if line_sep is None else reader.option("lineSep", line_sep)
    return numbered(placed(reader.text(path)))


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Plain text files as they arrive under a folder. A file comes whole in one micro-batch, in which ``numbered``
    gives its lines their numbers."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch)
    return placed(reader.text(path))


def placed(lines: DataFrame) -> DataFrame:
    """Lines with their file and the start of the split that holds them."""
    return lines.select("value", F.input_file_name().alias("file"), F.input_file_block_start().alias("_block"))


def numbered(lines: DataFrame) -> DataFrame:
    """Lines with ``line_no``, from the splits that ``placed`` tells."""
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(splits, ["file", "_block"]).select(
        "value", "file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no")
    )
