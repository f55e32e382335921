"""A table of packets laid out so that one device, or one day of all devices, lies in few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.session import stage

LEAST_FILES = 64
ROWS_PER_FILE = 1_000_000
_NO_TIME = -(2**62)


def clustered(packets: DataFrame, least_files: int = LEAST_FILES, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Adds ``tile``, the file that each packet belongs to: a grid over devices and times.

    Packets in the order of devices are cut into strips, a little more than the root of
    the number of files.  Each strip is cut by time into files of equal size.  A device
    then lies in the files of its strip, and a day in about two files of each strip
    besides its share; a large device fills strips of its own.  Packets without a
    device or a time come first in their order.  ``packets`` is a staged table with
    ``row_key, imei, timeIn``.
    """
    rows = packets.count()
    files = min(max(least_files, rows // rows_per_file), max(rows, 1))
    size = max(rows // files, 1)
    # Ranges of the sampled order of devices and times, numbered by the partition that holds them.
    strips = packets.repartitionByRange(math.ceil(1.2 * math.sqrt(files)), "imei", "timeIn", "row_key").withColumn("_strip", F.spark_partition_id())
    strips = stage(strips.withColumn("_hour", F.coalesce(F.floor(F.col("timeIn") / 3600), F.lit(_NO_TIME))), "layout-strips")
    # A packet's place in its strip: those of earlier hours, and its place within the hour.
    earlier = Window.partitionBy("_strip").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = strips.groupBy("_strip", "_hour").agg(F.count(F.lit(1)).alias("_n")).select(
        "_strip", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_strip", "_hour").orderBy("timeIn", "row_key")
    place = F.col("_before") + F.row_number().over(within) - 1
    tile = F.format_string("%05d-%06d", F.col("_strip"), F.floor(place / size))
    return strips.join(hours, ["_strip", "_hour"]).withColumn("tile", tile).select(*packets.columns, "tile")


def write_clustered(packets: DataFrame, path: str) -> None:
    """Writes one file per tile, each sorted by device and time, so that scans skip within files too."""
    tiles = clustered(packets)
    tiles.repartition("tile").sortWithinPartitions("tile", "imei", "timeIn").write.partitionBy("tile").parquet(path)


def files_of(table: DataFrame) -> DataFrame:
    """``row_key, imei, timeIn`` of a table read from files, and the name of each row's ``file`` within the table's folder."""
    path = F.col("_metadata.file_path")
    return table.select("row_key", "imei", "timeIn", F.concat_ws("/", F.element_at(F.split(path, "/"), -2), F.element_at(F.split(path, "/"), -1)).alias("file"))
