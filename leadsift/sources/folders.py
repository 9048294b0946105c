"""Files on disk in the form that the table readers take: numbered lines, and whole files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _file_name(path: Column) -> Column:
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """path, file_name, line_no (from 0) and line of all text files at ``path``.

    A large file is read in several splits by several tasks. Lines are counted within their split, and
    the lines of all earlier splits of the file are added: one small row per split, whatever its size.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    # A split's rows follow one another in one task.
    splits = lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = (F.col("row") - F.col("first") + F.col("before")).cast("int")
    return lines.join(splits, ["path", "split"]).select("path", _file_name(F.col("path")).alias("file_name"), number.alias("line_no"), "line")


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """file_id, file_name and content of all files at ``path``, each read whole: for files with quoted line breaks."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    return files.select(F.xxhash64("path").alias("file_id"), _file_name(F.col("path")).alias("file_name"), "content")
