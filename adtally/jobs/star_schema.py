"""Star schema of campaign records for BI tools: one fact table and four dimension tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from adtally.operators.cleaning import clean_records
from adtally.operators.joins import join_dimension
from adtally.operators.maintenance import IdentityAppender
from adtally.schemas import CAMPAIGN, CAMPAIGN_KEY, LONG, MEASURES, schema_of
from adtally.scratch import materialize
from adtally.sources.table import LoadId, Table, conform_to_schema_strict

# Maps each surrogate key to its natural key columns.
SURROGATE_KEYS = {
    "campaign_key": CAMPAIGN_KEY,
    "geo_key": ("country", "region", "city"),
    "audience_key": ("age_group", "gender", "device_type"),
    "targeting_key": ("campaign_type", "ad_group", "keyword"),
}


class StarSchema:
    """The fact and dimension tables at ``location``, created if missing. Surrogate keys never change once assigned."""

    def __init__(self, spark: SparkSession, location: str):
        def create_table(
            name: str,
            keys: list[str],
            columns: tuple[str, ...],
            day_column: str | None = None,
        ) -> Table:
            schema = schema_of(
                **dict.fromkeys(keys, LONG),
                **{column: CAMPAIGN[column].dataType for column in columns},
            )
            return Table.create(
                spark, f"{location.rstrip('/')}/{name}", schema, day_column
            )

        self.facts = create_table(
            "facts", list(SURROGATE_KEYS), ("date", *MEASURES), day_column="date"
        )
        self.dimensions = {
            key: create_table(key.removesuffix("_key"), [key], SURROGATE_KEYS[key])
            for key in SURROGATE_KEYS
        }

    def load(self, campaigns: DataFrame, date_filter: Column, load_id: LoadId) -> None:
        """Append the cleaned records matching ``date_filter``, unless ``load_id`` has already been applied.

        The fact table is written last so that a failed load leaves no orphaned fact rows.
        """
        if self.facts.includes(load_id):
            return
        facts = records = materialize(
            clean_records(
                conform_to_schema_strict(campaigns, CAMPAIGN).filter(date_filter)
            )
        )
        for key, columns in SURROGATE_KEYS.items():
            dimension = self.dimensions[key]
            new_rows = join_dimension(
                records.select(*columns).distinct(),
                dimension.read(),
                columns,
                "anti",
                nulls_match=True,
            )
            IdentityAppender(dimension, key).append(new_rows)
            facts = join_dimension(
                facts, dimension.read(), columns, nulls_match=True
            ).drop(*columns)
        self.facts.append(facts, load_id)

    def records(self) -> DataFrame:
        """Join the facts to their dimensions and return the four surrogate keys and the campaign record columns."""
        joined = self.facts.read()
        for key, dimension in self.dimensions.items():
            joined = join_dimension(joined, dimension.read(), [key])
        return joined.select(*SURROGATE_KEYS, *CAMPAIGN.names)
