"""Column expressions for site events, based on the timestamp, user_id, event_type and url columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_VIEW = "page_view"
CLICK = "click"
PURCHASE = "purchase"

# The event id breaks ties between equal timestamps.
EVENT_ORDER = ("timestamp", "event_id")

# Matches the URL parameter holding an ad's campaign id. Up to 18 digits always fit in a 64-bit integer.
CAMPAIGN_ID_PATTERN = r"[?&]campaign_id=([0-9]{1,18})(?:&|#|\z)"


def is_event_type(*event_types: str) -> Column:
    """Return whether the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def has_user_and_timestamp() -> Column:
    """Return whether the event has the user id and timestamp needed to order it in a user's history."""
    return F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()


def event_date() -> Column:
    """Return the event date in the visitor's local time."""
    return F.col("timestamp").cast("date")


def page_url() -> Column:
    """Return the URL without its query string and fragment."""
    return F.substring_index(F.substring_index("url", "?", 1), "#", 1)


def clicked_campaign_id() -> Column:
    """Return the campaign id of an ad click, or null for any other event."""
    digits = F.regexp_extract("url", CAMPAIGN_ID_PATTERN, 1)
    return F.when(
        is_event_type(CLICK) & F.col("url").rlike(CAMPAIGN_ID_PATTERN),
        digits.cast("long"),
    )
