"""Schema definitions and column groups shared across the library."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

_MAX_LENGTH_KEY = "max_length"


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_length_limits(schema: StructType, limits: Mapping[str, int]) -> StructType:
    """Return ``schema`` with maximum lengths, in Unicode code points, set as metadata on the given columns."""
    metadata = {name: {_MAX_LENGTH_KEY: limit} for name, limit in limits.items()}
    fields = [
        StructField(
            field.name, field.dataType, field.nullable, metadata.get(field.name)
        )
        for field in schema
    ]
    return StructType(fields)


def get_length_limits(schema: StructType) -> dict[str, int]:
    """Return the declared maximum lengths, keyed by column name."""
    return {
        field.name: field.metadata[_MAX_LENGTH_KEY]
        for field in schema
        if _MAX_LENGTH_KEY in field.metadata
    }


COUNTS = ("impressions", "clicks")
AMOUNTS = ("conversions", "cost")
MEASURES = (*COUNTS, *AMOUNTS)
RATIOS = ("ctr", "conversion_rate", "cpc")
DIMENSIONS = (
    "country",
    "region",
    "city",
    "age_group",
    "gender",
    "device_type",
    "campaign_type",
    "ad_group",
    "keyword",
)
CAMPAIGN_KEY = ("id", "name")
SEGMENT_KEY = (*CAMPAIGN_KEY, *DIMENSIONS)

# Maximum string length, in Unicode code points, that the warehouse accepts in each campaign column.
CAMPAIGN_TEXT_LIMITS = {
    "name": 255,
    "country": 50,
    "region": 50,
    "city": 50,
    "age_group": 20,
    "gender": 10,
    "device_type": 20,
    "campaign_type": 20,
    "ad_group": 50,
    "keyword": 50,
}
# Maximum string lengths, in Unicode code points, for the event table in a relational database.
EVENT_TEXT_LIMITS = {"event_id": 255, "event_type": 50, "url": 255}

# A row's sequence number in its source topic or feed.
POSITION = schema_of(seq=LONG)

CAMPAIGN_RECORD = schema_of(
    name=TEXT,
    impressions=INT,
    clicks=INT,
    conversions=DOUBLE,
    cost=DOUBLE,
    date=DATE,
    **dict.fromkeys(DIMENSIONS, TEXT),
)
CAMPAIGN = schema_of(schema_of(id=LONG), CAMPAIGN_RECORD)
ANALYSIS_ROW = schema_of(
    id=LONG,
    **dict.fromkeys(("name", *DIMENSIONS), TEXT),
    **dict.fromkeys(COUNTS, LONG),
    **dict.fromkeys((*AMOUNTS, *RATIOS), DOUBLE),
)

EVENT = schema_of(
    StructType([StructField("event_id", TEXT, nullable=False)]),
    timestamp=TIMESTAMP,
    user_id=LONG,
    event_type=TEXT,
    url=TEXT,
)
SENT_EVENT = schema_of(POSITION, schema_of(sent_at=TIMESTAMP), EVENT)

VISIT = schema_of(
    user_id=LONG,
    visit_date=DATE,
    page_views=INT,
    bounce_rate=DOUBLE,
    session_duration=INT,
)
REPORTED_VISIT = schema_of(POSITION, VISIT)

MESSAGE = schema_of(POSITION, received_at=TIMESTAMP, value=TEXT)
DEAD_LETTER = schema_of(POSITION, reason=TEXT, field=TEXT, value=TEXT)

FILE_LINE = schema_of(file_name=TEXT, line_no=LONG, line=TEXT)
REJECTED_LINE = schema_of(FILE_LINE, reason=TEXT)

BUDGET = schema_of(
    campaign_id=LONG,
    customer_id=LONG,
    channel_type=TEXT,
    status=TEXT,
    amount_micros=LONG,
)
ACCOUNT_REPORT = schema_of(
    batch_id=LONG,
    fetched_at=TIMESTAMP,
    results=ArrayType(
        schema_of(
            customer=schema_of(id=LONG, descriptive_name=TEXT, currency_code=TEXT)
        )
    ),
)
