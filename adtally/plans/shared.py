"""Default lookback period and shared SQL fragments for the named queries."""

from datetime import date

from adtally.periods import Lookback
from adtally.schemas import DIMENSIONS, SEGMENT_KEY, VISIT

DEFAULT_PERIOD = Lookback(date(2024, 8, 31), days=30)

START_SQL = f"DATE '{DEFAULT_PERIOD.start}'"
AS_OF_SQL = f"DATE '{DEFAULT_PERIOD.as_of}'"
DIMENSION_LIST = ", ".join(DIMENSIONS)
SEGMENT_LIST = ", ".join(SEGMENT_KEY)
VISIT_LIST = ", ".join(VISIT.names)

PAGE_SQL = "regexp_extract(url, '^[^?#]*')"
CLICKED_CAMPAIGN_SQL = """CASE WHEN event_type = 'click'
    THEN TRY_CAST(regexp_extract(url, '[?&]campaign_id=([0-9]{1,18})(&|#|$)', 1) AS BIGINT) END"""

MEASURE_SUMS = """sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(conversions) AS conversions, sum(cost) AS cost"""
RATIO_COLUMNS = """coalesce(100.0 * clicks / nullif(impressions, 0), 0) AS ctr,
    coalesce(100.0 * conversions / nullif(clicks, 0), 0) AS conversion_rate,
    coalesce(cost / nullif(clicks, 0), 0) AS cpc"""

FINITE_CTE = """finite AS (
    SELECT * REPLACE (
        if(isfinite(conversions), conversions, NULL) AS conversions, if(isfinite(cost), cost, NULL) AS cost)
    FROM campaigns)"""

FILLED_MEASURES = """coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    if(isfinite(conversions), conversions, 0) AS conversions, if(isfinite(cost), cost, 0) AS cost"""

CLEANED_CTE = f"""cleaned AS (SELECT * REPLACE ({FILLED_MEASURES}) FROM (SELECT DISTINCT * FROM campaigns)),
recent AS (SELECT * FROM cleaned WHERE date >= {START_SQL})"""

TRACKED_CTE = "tracked AS (SELECT * FROM stored_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)"


def exact_sum_sql(column: str) -> str:
    """Build SQL that sums a double column using decimal arithmetic."""
    return f"sum({column}::VARCHAR::DECIMAL(27, 9))"


def rounded_sum_sql(column: str) -> str:
    """Build SQL for the exact sum of a double column, rounded to two decimal places."""
    return f"round({exact_sum_sql(column)}, 2)"


def hundredths_sql(numerator: str, divisor: str, scale: int = 1) -> str:
    """Build SQL for ``scale * numerator / divisor`` in whole hundredths.

    Uses integer arithmetic and rounds half away from zero.
    """
    scaled_numerator = f"(abs({numerator}) * 1000000000::HUGEINT)::HUGEINT"
    scaled_divisor = f"(abs({divisor}) * 1000000000::HUGEINT)"
    magnitude = f"({scaled_numerator} * {200 * scale} + {scaled_divisor}) // (2 * {scaled_divisor})"
    return f"if({divisor} = 0, 0, sign({numerator}) * sign({divisor}) * ({magnitude}))::BIGINT"


def analysis_sql(name: str = "analysis", start: str = START_SQL) -> str:
    """Build CTEs that aggregate segment metrics from ``start`` onward.

    Must follow ``CLEANED_CTE``. The ``<name>_flagged`` CTE adds a flag for each anomaly rule.
    """
    return f"""{name}_totals AS (
    SELECT {SEGMENT_LIST}, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        {exact_sum_sql("conversions")} AS conversions, {exact_sum_sql("cost")} AS cost
    FROM cleaned WHERE date >= {start} GROUP BY ALL),
{name} AS (
    SELECT {SEGMENT_LIST}, impressions, clicks,
        round(t.conversions, 2)::DOUBLE AS conversions, round(t.cost, 2)::DOUBLE AS cost,
        {hundredths_sql("clicks", "impressions", 100)} / 100 AS ctr,
        {hundredths_sql("t.conversions", "clicks", 100)} / 100 AS conversion_rate,
        {hundredths_sql("t.cost", "clicks")} / 100 AS cpc
    FROM {name}_totals t),
{name}_flagged AS (
    SELECT *, {exceeds_three_times_mean_sql("cpc")} AS cpc_hit, {exceeds_three_times_mean_sql("ctr")} AS ctr_hit,
        conversion_rate > 100 AS conversion_hit
    FROM {name})"""


def exceeds_three_times_mean_sql(ratio: str, window: str = "") -> str:
    """Build an exact SQL check for whether a two-decimal ratio exceeds three times its mean over ``window``."""
    decimal_ratio = f"{ratio}::DECIMAL(18, 2)"
    return f"{decimal_ratio} * count(*) OVER ({window}) > 3 * sum({decimal_ratio}) OVER ({window})"


ANALYSIS_CTE = f"{CLEANED_CTE},\n{analysis_sql()}"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_JSON_TYPES = {
    "INTEGER": ("'BIGINT', 'UBIGINT'", ".*"),
    "BIGINT": ("'BIGINT', 'UBIGINT'", ".*"),
    "DOUBLE": ("'BIGINT', 'UBIGINT', 'DOUBLE'", ".*"),
    "VARCHAR": ("'VARCHAR'", "(?s).*"),
    "DATE": ("'VARCHAR'", _DATE_PATTERN),
    "TIMESTAMP": (
        "'VARCHAR'",
        _DATE_PATTERN + r"T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    ),
}


def decoded_sql(
    table: str, field_types: dict[str, str], required: tuple[str, ...] = ()
) -> str:
    """Build the ``decoded`` CTE: messages from ``table`` with typed fields, validation status and failing field."""
    typed_columns = []
    missing_cases = []
    invalid_cases = []
    for name, sql_type in field_types.items():
        json_type = f"json_type(doc, '$.{name}')"
        raw_value = f"json_extract_string(doc, '$.{name}')"
        allowed_types, pattern = _JSON_TYPES[sql_type]
        is_well_formed = f"{json_type} IN ({allowed_types}) AND regexp_full_match({raw_value}, '{pattern}')"
        typed_columns.append(
            f'if({is_well_formed}, TRY_CAST({raw_value} AS {sql_type}), NULL) AS "{name}"'
        )
        missing_cases.append(f"WHEN {json_type} IS NULL THEN '{name}'")
        null_guard = "" if name in required else f" AND {json_type} <> 'NULL'"
        invalid_cases.append(f"""WHEN "{name}" IS NULL{null_guard} THEN '{name}'""")
    return f"""documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN if(json_type(value) = 'OBJECT', value, NULL) END AS doc FROM {table}),
typed AS (SELECT *, {", ".join(typed_columns)} FROM documents),
checked AS (SELECT *, CASE {" ".join(missing_cases)} END AS missing, CASE {" ".join(invalid_cases)} END AS faulty FROM typed),
decoded AS (
    SELECT *, if(doc IS NULL, NULL, coalesce(missing, faulty)) AS field,
        CASE WHEN doc IS NULL THEN 'bad_json' WHEN missing IS NOT NULL THEN 'missing_key'
            WHEN faulty IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS verdict
    FROM checked),
accepted AS (SELECT seq, {", ".join(f'"{name}"' for name in field_types)} FROM decoded WHERE verdict = 'ok')"""


DECODED_CAMPAIGNS_CTE = decoded_sql(
    "campaign_messages",
    {
        "name": "VARCHAR",
        "impressions": "INTEGER",
        "clicks": "INTEGER",
        "conversions": "DOUBLE",
        "cost": "DOUBLE",
        "date": "DATE",
        **dict.fromkeys(DIMENSIONS, "VARCHAR"),
    },
)
DECODED_EVENTS_CTE = decoded_sql(
    "event_messages",
    {
        "event_id": "VARCHAR",
        "timestamp": "TIMESTAMP",
        "user_id": "BIGINT",
        "event_type": "VARCHAR",
        "url": "VARCHAR",
    },
    required=("event_id",),
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_CSV_TYPES = {
    "user_id": ("BIGINT", "-?[0-9]+"),
    "visit_date": ("DATE", _DATE_PATTERN),
    "page_views": ("INTEGER", "-?[0-9]+"),
    "bounce_rate": ("DOUBLE", r"-?[0-9]+(\.[0-9]+)?"),
    "session_duration": ("INTEGER", "-?[0-9]+"),
}
_CSV_TEXT_COLUMNS = ", ".join(
    f"b.fields[list_position(h.fields, '{name}')] AS {name}_text" for name in _CSV_TYPES
)
_CSV_HEADER_IS_VALID = " AND ".join(
    f"len(list_filter(h.fields, lambda f: f = '{name}')) = 1" for name in _CSV_TYPES
)
_CSV_TYPED_COLUMNS = ", ".join(
    f"if(regexp_full_match({name}_text, '{pattern}'), TRY_CAST({name}_text AS {sql_type}), NULL) AS {name}"
    for name, (sql_type, pattern) in _CSV_TYPES.items()
)
_CSV_HAS_PARSE_ERROR = " OR ".join(
    f"({name}_text <> '' AND {name} IS NULL)" for name in _CSV_TYPES
)

VALIDATED_LINES_CTE = f"""stripped AS (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM session_lines),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*') THEN list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: trim(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ' ')) END AS fields
    FROM stripped),
bound AS (
    SELECT b.file_name, b.line_no, {_CSV_HEADER_IS_VALID} AS good_header, len(b.fields) = len(h.fields) AS good_shape,
        {_CSV_TEXT_COLUMNS}
    FROM split b LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_name)
    WHERE b.line_no <> 1 AND b.line <> ''),
validated AS (
    SELECT file_name, line_no, {VISIT_LIST},
        CASE WHEN good_header IS NOT TRUE THEN 'bad_header' WHEN good_shape IS NOT TRUE THEN 'bad_shape'
            WHEN user_id_text = '' THEN 'missing_user' WHEN {_CSV_HAS_PARSE_ERROR} THEN 'bad_value' ELSE 'ok' END AS verdict
    FROM (SELECT *, {_CSV_TYPED_COLUMNS} FROM bound))"""

LAST_VISITS_CTE = f"""last_visits AS (
    SELECT {VISIT_LIST} FROM web_sessions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)"""


def sessions_sql(events_table: str) -> str:
    """Build the ``sessions`` CTE from ``events_table``, whose user IDs and timestamps must be non-null."""
    return f"""paused AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM {events_table}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS number FROM paused),
sessions AS (
    SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS event_count,
        count(*) FILTER (event_type = 'page_view') AS page_views, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM numbered GROUP BY user_id, number)"""
