"""Read and write the session CSV files that the site tracker exports and the warehouse loads."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.text import format_plain_decimal
from adtally.operators.joins import broadcast_if_small
from adtally.schemas import VISIT
from adtally.scratch import materialize
from adtally.sources.files import REPLACED_SUFFIX, Folder, ManagedFolder

HEADER = ",".join(VISIT.names)
_EXPORT_PREFIX = "export-"


def export_visits(visits: DataFrame, location: str) -> str:
    """Write the visits as CSV files with headers, replacing the previous export, and return the output path.

    Each export goes to the next numbered folder under ``location``, so a failure never corrupts the previous one.
    On success, earlier exports are archived in ``<location>.replaced``, where readers will not pick them up.
    """
    folder = Folder(visits.sparkSession, location.rstrip("/"))
    previous_exports = _list_export_names(folder)
    export_number = (
        int(previous_exports[-1].removeprefix(_EXPORT_PREFIX)) + 1
        if previous_exports
        else 1
    )
    export_path = f"{folder.location}/{_EXPORT_PREFIX}{export_number:08d}"
    export_df = visits.select(*VISIT.names).withColumn(
        "bounce_rate", format_plain_decimal(F.col("bounce_rate"))
    )
    export_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).csv(export_path, header=True)
    for name in previous_exports:
        archive = ManagedFolder(
            folder.spark, folder.beside(REPLACED_SUFFIX).location, name
        )
        Folder(folder.spark, f"{folder.location}/{name}").move_to(archive)
    return export_path


def get_latest_export_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete export under ``location``, or ``location`` if there is none."""
    folder = Folder(spark, location)
    latest = next(
        (
            name
            for name in reversed(_list_export_names(folder))
            if folder.holds(f"{name}/_SUCCESS")
        ),
        None,
    )
    return f"{location.rstrip('/')}/{latest}" if latest else location


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the visits from the latest export, each with its raw CSV line."""
    lines = spark.read.text(get_latest_export_path(spark, location)).filter(
        F.col("value") != HEADER
    )
    parsed = lines.select(
        F.from_csv("value", VISIT.simpleString()).alias("visit"),
        F.col("value").alias("line"),
    )
    return parsed.select("visit.*", "line")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read every line of the CSV files at ``location`` as file_name, line_no (1-based) and line.

    Spark's CSV reader applies one header to all files and does not track line numbers, but a load needs each
    file's own header and line order. Large files are still read in parallel: lines are numbered within
    each file block, then offset by the line counts of the preceding blocks.
    """
    raw_df = spark.read.text(
        get_latest_export_path(spark, location), lineSep="\n", recursiveFileLookup=True
    )
    lines = materialize(
        raw_df.select(
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    line_offsets = materialize(
        blocks.select(
            "file_name", "block", (last_line_no - F.col("last")).alias("shift")
        )
    )
    joined = lines.join(broadcast_if_small(line_offsets), ["file_name", "block"])
    return joined.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def _list_export_names(folder: Folder) -> list[str]:
    return [
        name for name in folder.names() if re.fullmatch(f"{_EXPORT_PREFIX}[0-9]+", name)
    ]
