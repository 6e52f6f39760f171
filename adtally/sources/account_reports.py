"""Readers for the ad service's account query responses, stored as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schemas import ACCOUNT_REPORT


def read_account_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read response batches from JSON Lines files. A malformed record fails the read."""
    return spark.read.schema(ACCOUNT_REPORT).json(location, mode="FAILFAST")


def list_accounts(reports: DataFrame) -> DataFrame:
    """Explode each batch into one row per customer, with its index in the results array."""
    results = reports.select(
        "batch_id", F.posexplode("results.customer").alias("result_index", "customer")
    )
    return results.filter(F.col("customer").isNotNull()).select(
        "batch_id",
        "result_index",
        F.col("customer.id").alias("customer_id"),
        "customer.descriptive_name",
        "customer.currency_code",
    )
