"""Readers for the input datasets, each a Parquet file or folder named ``<dataset>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally import schemas
from adtally.sources.files import Folder

DATASET_SCHEMAS = {
    "campaigns": schemas.CAMPAIGN,
    "campaign_messages": schemas.MESSAGE,
    "campaign_budgets": schemas.BUDGET,
    "account_reports": schemas.ACCOUNT_REPORT,
    "user_events": schemas.SENT_EVENT,
    "event_messages": schemas.MESSAGE,
    "stored_events": schemas.EVENT,
    "user_interactions": schemas.VISIT,
    "web_sessions": schemas.REPORTED_VISIT,
    "session_lines": schemas.FILE_LINE,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder or file, oldest files first."""
    if Folder(spark, location).is_single_file():
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(location)
