"""The warehouse's campaign, user and event tables, and the quarantine tables for rejected records."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from adtally.schemas import (
    CAMPAIGN,
    CAMPAIGN_TEXT_LIMITS,
    DEAD_LETTER,
    EVENT,
    EVENT_TEXT_LIMITS,
    POSITION,
    REJECTED_LINE,
    TEXT,
    VISIT,
    with_length_limits,
    schema_of,
)
from adtally.sources import views
from adtally.sources.database import Database
from adtally.sources.table import Table


class Quarantine:
    """The tables of rejected records at ``location``. Each is created on first use."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @cached_property
    def campaigns(self) -> Table:
        """Untruncated campaign records that exceed the campaign table's string length limits."""
        return Table.create(
            self.spark,
            f"{self.location}/campaigns",
            schema_of(CAMPAIGN, POSITION, reason=TEXT),
        )

    @cached_property
    def session_lines(self) -> Table:
        """Session CSV lines that could not be loaded."""
        return Table.create(self.spark, f"{self.location}/session_lines", REJECTED_LINE)

    @cached_property
    def campaign_messages(self) -> Table:
        """The dead-letter table for the campaign topic."""
        return Table.create(
            self.spark, f"{self.location}/campaign_messages", DEAD_LETTER
        )

    @cached_property
    def event_messages(self) -> Table:
        """The dead-letter table for the event topic."""
        return Table.create(self.spark, f"{self.location}/event_messages", DEAD_LETTER)


class Warehouse:
    """Opens the warehouse of Parquet tables at ``location``, creating any missing tables.

    ``text_limits`` sets the maximum string length per column, and applies only when the campaign table is
    first created. Each table has a ``seq`` column with the position of the row's source message; it is null
    for rows loaded from files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        text_limits: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        campaign_schema = schema_of(
            with_length_limits(CAMPAIGN, text_limits or {}), POSITION
        )
        visit_schema = schema_of(VISIT, POSITION)
        self.campaigns = Table.create(
            spark, f"{self.location}/campaigns", campaign_schema, day_column="date"
        )
        self.users = Table.create(
            spark,
            f"{self.location}/user_interactions",
            visit_schema,
            view=views.latest_per_key_sql("user_id"),
        )
        self.events = Table.create(
            spark, f"{self.location}/events", schema_of(EVENT, POSITION)
        )
        self.quarantine = Quarantine(spark, f"{self.location}/quarantine")


class DatabaseWarehouse:
    """Opens the warehouse in a relational database, creating any missing tables.

    The database enforces primary keys and generates campaign record IDs. Rejected records would not fit its
    schemas, so they are written to Parquet tables at ``quarantine_location``.
    """

    def __init__(
        self, database: Database, quarantine_location: str, event_table: str = "events"
    ):
        self.campaigns = database.table("campaigns")
        self.users = database.table("user_interactions")
        self.events = database.table(event_table)
        self.quarantine = Quarantine(database.spark, quarantine_location)
        self.campaigns.create(
            with_length_limits(CAMPAIGN, CAMPAIGN_TEXT_LIMITS),
            key="id",
            generate_key=True,
        )
        self.users.create(VISIT, key="user_id")
        self.events.create(with_length_limits(EVENT, EVENT_TEXT_LIMITS), key="event_id")


AnyWarehouse = Warehouse | DatabaseWarehouse
