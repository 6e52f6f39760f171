"""Resolve command-line locations to sources, targets and topics."""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.sources.database import Database
from adtally.sources.table import Table, conform_to_schema_strict
from adtally.sources.targets import ParquetFolder, Target
from adtally.sources.topics import FolderTopic, KafkaTopic, Topic
from adtally.sources.warehouse import AnyWarehouse, DatabaseWarehouse, Warehouse

DATABASE_PREFIX = "db:"
PARQUET_PREFIX = "parquet:"
KAFKA_PREFIX = "kafka:"


class LocationResolver:
    """Resolves ``db:TABLE``, ``db:TABLE:RANGE_COLUMN``, ``parquet:FOLDER``, ``kafka:TOPIC`` and folder paths.

    Addresses and credentials are read from a JSON file to keep them off the command line:
    ``{"database": {"url": ..., "options": {...}}, "kafka": {"brokers": ..., "options": {...}}}``.
    """

    def __init__(self, spark: SparkSession, connections_file: str | None = None):
        self.spark = spark
        self._connections = (
            json.loads(Path(connections_file).read_text()) if connections_file else {}
        )

    def read(self, location: str, schema: StructType) -> DataFrame:
        """Read a database table, a stored table or plain Parquet files and conform the rows to ``schema``."""
        source = self.target(location)
        if isinstance(source, Table) and not source.exists():
            return conform_to_schema_strict(self.spark.read.parquet(location), schema)
        return conform_to_schema_strict(source.read(), schema)

    def target(self, location: str) -> Target:
        """Resolve ``location`` to a database table, a folder of plain Parquet files or a stored table."""
        if location.startswith(DATABASE_PREFIX):
            return self.database().table(
                *location.removeprefix(DATABASE_PREFIX).split(":", 1)
            )
        if location.startswith(PARQUET_PREFIX):
            return ParquetFolder(self.spark, location.removeprefix(PARQUET_PREFIX))
        return Table(self.spark, location)

    def warehouse(
        self, location: str, quarantine_path: str | None, event_table: str
    ) -> AnyWarehouse:
        """Return a file-based warehouse or, for ``db:``, a database one that writes rejects to ``quarantine_path``."""
        if not location.startswith(DATABASE_PREFIX):
            if quarantine_path:
                raise ValueError(
                    "a warehouse folder holds its own quarantine, so leave out --quarantine"
                )
            return Warehouse(self.spark, location)
        if location != DATABASE_PREFIX or not quarantine_path:
            raise ValueError(
                f"name a database warehouse as --warehouse {DATABASE_PREFIX} --quarantine FOLDER"
            )
        return DatabaseWarehouse(self.database(), quarantine_path, event_table)

    def database(self) -> Database:
        """Return the database configured in the connections file."""
        return Database(self.spark, **self._connection("database"))

    def topic(self, location: str) -> Topic:
        """Resolve ``location`` to a Kafka topic or a message folder."""
        if location.startswith(KAFKA_PREFIX):
            return KafkaTopic(
                self.spark,
                name=location.removeprefix(KAFKA_PREFIX),
                **self._connection("kafka"),
            )
        return FolderTopic(self.spark, location)

    def _connection(self, connection_type: str) -> dict:
        if connection_type not in self._connections:
            raise ValueError(
                f'pass --connections with a file that has a "{connection_type}" entry'
            )
        return self._connections[connection_type]
