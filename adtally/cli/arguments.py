"""The commands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from adtally.cli import commands
from adtally.operators.anomalies import DEFAULT_THRESHOLD_FACTOR
from adtally.operators.reports import DEFAULT_LANGUAGE, REPORT_TEMPLATES
from adtally.periods import Lookback
from adtally.plans.catalog import get_named_queries

OPTIONS = {
    "campaigns": {"help": "the campaign records"},
    "events": {"help": "the site events"},
    "users": {"help": "the user table"},
    "visits": {"help": "the reported visits"},
    "sessions": {"help": "the folder of session CSV files"},
    "responses": {"help": "the folder of saved JSON responses"},
    "data": {"help": "the folder of <dataset>.parquet inputs"},
    "topic": {"help": "a message folder, or kafka:TOPIC"},
    "warehouse": {
        "help": "the warehouse folder; the ingest and relay commands also take db:"
    },
    "quarantine": {"help": "the folder for input that the database refuses"},
    "event-table": {
        "default": "events",
        "help": "the database's event table (default: %(default)s)",
    },
    "table": {"help": "the folder of the stored table"},
    "analytics": {"help": "the analysis table: a folder, parquet:FOLDER or db:TABLE"},
    "anomalies": {"help": "the anomaly table: a folder, parquet:FOLDER or db:TABLE"},
    "output": {"help": "the result table: a folder, parquet:FOLDER or db:TABLE"},
    "checkpoint": {"help": "where a stream saves its position; reuse it to resume"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running and poll this often, such as '10 seconds'",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running when the input is drained",
    },
    "as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD (default: today)",
    },
    "days": {
        "type": int,
        "default": Lookback.days,
        "help": "the days to look back (default: %(default)s)",
    },
    "only": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "DATE",
        "help": "work on these dates only",
    },
    "factor": {
        "type": float,
        "default": DEFAULT_THRESHOLD_FACTOR,
        "help": "times the mean that is still normal",
    },
    "clear-stale": {
        "action": "store_true",
        "help": "empty the anomaly table if this run finds none",
    },
    "idle-as-null": {
        "action": "store_true",
        "help": "treat 0/0 as undefined instead of 0",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on invalid input instead of quarantining it",
    },
    "load-name": {
        "help": "a name for this load; a name that was applied before is skipped"
    },
    "language": {
        "choices": REPORT_TEMPLATES,
        "default": DEFAULT_LANGUAGE,
        "help": "the language of the report",
    },
    "max-events": {
        "type": int,
        "default": 10,
        "help": "the messages to take (default: %(default)s)",
    },
    "time-limit": {"type": float, "metavar": "SECONDS", "help": "stop after this long"},
}

_PERIOD_OPTIONS = ["as-of", "days"]
_CONSUMER_OPTIONS = ["every", "strict"]
_DATABASE_OPTIONS = ["quarantine", "event-table"]
_INGEST_OPTIONS = [
    "campaigns",
    "sessions",
    "topic",
    "warehouse",
    "checkpoint",
    "output",
]


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. The function to run is in the result's ``command``."""
    parser = ArgumentParser(
        prog="adtally",
        description="Advertising campaign and site traffic analytics on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--connections",
        metavar="FILE",
        help="JSON settings for db: and kafka: locations",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
        return subparser

    add(
        commands.analyze,
        ["campaigns", "analytics", "anomalies"],
        [*_PERIOD_OPTIONS, "factor", "clear-stale"],
    )
    add(commands.analyze_rows, ["campaigns", "analytics"], ["factor", "idle-as-null"])
    add(commands.load, ["campaigns", "sessions", "warehouse"], ["load-name", "strict"])
    add(
        commands.load_into_database,
        ["campaigns", "sessions", "quarantine"],
        ["event-table", "load-name", "strict"],
    )
    add(
        commands.ingest,
        _INGEST_OPTIONS,
        [*_PERIOD_OPTIONS, *_DATABASE_OPTIONS, "load-name", "language"],
    )
    continuous = add(
        commands.ingest_continuously,
        _INGEST_OPTIONS,
        [*_PERIOD_OPTIONS, *_DATABASE_OPTIONS, "load-name", "every"],
    )
    continuous.set_defaults(every="10 seconds")
    add(
        commands.relay_events,
        ["events", "topic", "warehouse", "checkpoint"],
        [*_DATABASE_OPTIONS, "follow"],
    )
    add(
        commands.relay_campaigns,
        ["campaigns", "topic", "warehouse", "checkpoint", "output"],
        [*_PERIOD_OPTIONS, *_DATABASE_OPTIONS],
    )

    consume = add(
        commands.consume, ["topic", "warehouse", "checkpoint"], _CONSUMER_OPTIONS
    )
    consume.add_argument("kind", choices=commands.TOPIC_CONSUMERS)
    consume = add(
        commands.consume_into_database,
        ["topic", "quarantine", "checkpoint"],
        ["event-table", *_CONSUMER_OPTIONS],
    )
    consume.add_argument("kind", choices=commands.DATABASE_CONSUMERS)
    add(commands.take, ["topic", "table"], ["max-events", "time-limit"])
    add(commands.take_events, ["topic", "warehouse"], ["max-events", "time-limit"])
    add(commands.upsert_visits, ["visits", "warehouse", "checkpoint"], ["every"])
    live_events = add(
        commands.live_events, ["events", "table", "checkpoint"], ["every"]
    )
    live_events.add_argument("kind", choices=commands.LIVE_EVENT_TABLES)
    add(
        commands.live_metrics,
        ["campaigns", "table", "checkpoint", "as-of"],
        ["days", "every"],
    )
    add(commands.live_alerts, ["topic", "campaigns", "table", "checkpoint"], ["every"])

    add(commands.add_daily_totals, ["campaigns", "table", "load-name"])
    add(commands.merge_daily_totals, ["topic", "table"], ["as-of"])
    add(commands.backfill, ["campaigns", "table"], ["days", "only"])
    add(commands.load_star_schema, ["campaigns", "warehouse", "load-name"], ["only"])
    add(commands.profile_users, ["users", "visits", "events", "output"])
    add(commands.publish_events, ["events", "topic"])
    add(commands.export_sessions, ["visits", "sessions"])
    add(commands.import_accounts, ["responses", "output"])
    add(commands.compact, ["table"])

    query = add(commands.query, ["data"], [*_PERIOD_OPTIONS, "output"])
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
