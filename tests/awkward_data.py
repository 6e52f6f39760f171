"""Small edge-case datasets with many ties, nulls, duplicates, boundary values and hot keys.

All data is synthetic, including the deliberately corrupted messages and CSV lines.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_campaign, make_event, make_message, make_visit

HOT_ID = 2**40
NAMES = [None, "", "Sale", "Sale ", "SALE", 'Été, "82"', "𝒳" * 256]
URLS = [
    None,
    "",
    "?x",
    "/home",
    "/HOME",
    "/product#a?b",
    "/cart",
    "/cart?step=2",
    "/checkout",
    "/guide/é",
]
AD_URLS = [
    f"/home?campaign_id={HOT_ID}",
    "/home?campaign_id=1#top",
    "/product?a=1&campaign_id=002&campaign_id=3",
    "/home?campaign_id=x&campaign_id=3",
    "/home?campaign_id=999",
    "/home?campaign_id=1234567890123456789",
]
EVENT_TYPES = ["page_view"] * 6 + ["click"] * 4 + ["purchase"] * 2 + ["Click", None]
# Covers a month boundary, a week boundary and the start of daylight saving time in the test session's time zone.
BUSY_TIMES = [
    datetime(2024, 7, 31, 22),
    datetime(2024, 8, 18, 22),
    datetime(2024, 8, 30, 22),
    datetime(2024, 3, 10),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '{"name": "cut',
    "{'name': 'x'}",
    "{} trailing",
]


def make_edge_case_datasets(seed=7):
    rng = random.Random(seed)
    campaigns = _make_campaigns(rng, 1500)
    stored_events = _make_events(rng, 900, "s")
    users = [
        {**_make_visit(rng), "user_id": user_id}
        for user_id in [HOT_ID, *range(-1, 24, 2)]
    ]
    return {
        "campaigns": campaigns,
        "campaign_messages": _make_campaign_messages(rng, campaigns),
        "campaign_budgets": _make_budgets(rng),
        "account_reports": _make_account_reports(rng),
        "stored_events": stored_events,
        "user_events": _make_sent_events(rng),
        "event_messages": _make_event_messages(rng, stored_events),
        "user_interactions": users,
        "web_sessions": [
            {**_make_visit(rng), "seq": seq}
            for seq in rng.sample(range(-50, 2000), 400)
        ],
        "session_lines": _make_session_lines(rng),
    }


def _make_skewed_key(rng, count):
    return HOT_ID if rng.random() < 1 / 3 else rng.randrange(-1, count)


def _make_campaigns(rng, count):
    rows = []
    for _ in range(count):
        day = rng.choice(
            [None, *[date(2024, 8, 1) + timedelta(days=rng.randint(-35, 34))] * 20]
        )
        row = make_campaign(
            _make_skewed_key(rng, 8),
            impressions=rng.choice([None, 0, 8, 200, 1000, 4000, 2**31 - 1]),
            clicks=rng.choice([None, 0, 0, 1, 2, 8, 40, 200, -4]),
            conversions=rng.choice(
                [None, math.nan, 0.0, 0.0, 0.005, 0.25, 1.005, 9.0, -0.5]
            ),
            cost=rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    0.0,
                    0.1,
                    0.2,
                    1.005,
                    2.675,
                    12.0,
                    30.0,
                    900.0,
                    -1.125,
                ]
            ),
            day=day,
            country=rng.choice([None, "A", "A", "A "]),
            city=rng.choice([None, "X"]),
            campaign_type=rng.choice([None, "Search", "Search"]),
            keyword=rng.choice([None, "", " ", "é", "z" * 51, *"abcdefghijkZ"]),
        )
        if rng.random() < 0.2:
            row["name"] = rng.choice(NAMES)
        rows.append(row)
    near_duplicates = [
        {**row, "cost": 0.0} for row in rows[:200] if row["cost"] is None
    ]
    return rows + rows[:100] + near_duplicates


def _make_events(rng, count, prefix):
    rows = []
    for id_suffix in rng.sample(range(10 * count), count):
        minutes = rng.choice(
            [
                None,
                *[15 * rng.randrange(16) + rng.choice([0, 0, 0, 1 / 60_000_000])] * 30,
            ]
        )
        user_id = rng.choice([None, *[_make_skewed_key(rng, 16)] * 20])
        event_type = rng.choice(EVENT_TYPES)
        url = rng.choice(URLS + 3 * AD_URLS if event_type == "click" else URLS)
        rows.append(
            make_event(
                f"{prefix}{id_suffix}",
                minutes,
                user_id,
                event_type,
                url,
                rng.choice(BUSY_TIMES),
            )
        )
    return rows


def _make_sent_events(rng):
    events = _make_events(rng, 600, "u")
    burst = [
        make_event(f"b{n}", 117 + n / 6, HOT_ID, "click", "/home", BUSY_TIMES[1])
        for n in range(36)
    ]
    id_collisions = [{**row, "url": "/other"} for row in events[:60]]
    rows = events + burst + burst[:9] + events[30:130] + id_collisions
    rng.shuffle(rows)
    start = datetime(2024, 8, 18, 20)
    return [
        {"seq": 3 * n, "sent_at": start + timedelta(minutes=10 * n), **row}
        for n, row in enumerate(rows)
    ]


def _make_messages_with_errors(rng, rows, invalid_values):
    payloads = []
    for row in rows:
        random_value = rng.random()
        if random_value < 0.05:
            payloads.append(rng.choice(MALFORMED_JSON))
        elif random_value < 0.1:
            missing_field = rng.choice(sorted(invalid_values))
            payloads.append(
                {name: value for name, value in row.items() if name != missing_field}
            )
        elif random_value < 0.25:
            name = rng.choice(sorted(invalid_values))
            payloads.append({**row, name: rng.choice(invalid_values[name])})
        else:
            payloads.append(
                {"extra": {"name": 1, "url": 2}, **row} if random_value < 0.35 else row
            )
    start = datetime(2024, 7, 25)
    return [
        {**make_message(n, value), "received_at": start + timedelta(hours=n)}
        for n, value in enumerate(payloads)
    ]


def _make_campaign_messages(rng, campaigns):
    rows = [
        {
            name: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for name, value in row.items()
        }
        for row in campaigns[:80] + _make_campaigns(rng, 150)
    ]
    invalid_values = {
        "name": [5, ["x"]],
        "impressions": ["12", 2**31, True],
        "clicks": [3.0, 1e30],
        "cost": ["1.5", {}],
        "date": ["2024-02-30", "2024-8-1", "2024-08-01T00:00:00", 20240801],
    }
    return _make_messages_with_errors(rng, rows, invalid_values)


def _make_event_messages(rng, stored_events):
    new_events = _make_events(rng, 200, "m")
    rows = (
        new_events
        + stored_events[:40]
        + [{**row, "url": "/again"} for row in new_events[:60]]
    )
    invalid_values = {
        "event_id": [None, 5],
        "timestamp": [
            "2024-08-01 10:00:00",
            "2024-08-01T24:00:00",
            "2024-08-01T10:00:00.1234567",
            1722506400,
        ],
        "user_id": ["7", 7.0, 2**63],
        "url": [False],
    }
    return _make_messages_with_errors(rng, rows, invalid_values)


def _make_budgets(rng):
    return [
        {
            "campaign_id": campaign_id,
            "customer_id": rng.choice([1, 1, 1, 2, 3]),
            "channel_type": rng.choice(["SEARCH", "DISPLAY", "VIDEO"]),
            "status": rng.choice(["ENABLED"] * 5 + ["PAUSED"]),
            "amount_micros": rng.choice(
                [None, 0, 12_000_000, 12_000_000, 30_000_001, 900_000_000]
            ),
        }
        for campaign_id in [HOT_ID, *range(1, 12)]
    ]


def _make_account_reports(rng):
    def make_result():
        customer = {
            "id": rng.choice([None, 1, 2]),
            "descriptive_name": rng.choice(NAMES),
            "currency_code": "EUR",
        }
        return rng.choice(
            [
                None,
                {"customer": None},
                {"customer": {}},
                {"customer": customer},
                {"customer": customer},
            ]
        )

    batches = [None, [], *([make_result() for _ in range(8)] for _ in range(5))]
    fetched_at = datetime(2024, 8, 1)
    return [
        {"batch_id": n, "fetched_at": fetched_at, "results": results}
        for n, results in enumerate(batches)
    ]


def _make_visit(rng):
    return make_visit(
        rng.choice([None, *[_make_skewed_key(rng, 16)] * 12]),
        page_views=rng.choice([None, 1, 1, 1, 4]),
        visit_date=rng.choice([None, *[date(2024, 7, 31)] * 5]),
        bounce_rate=rng.choice([None, math.nan, 0.00001, *[0.5] * 8]),
        session_duration=rng.choice([None, 0, -1, *[60] * 8]),
    )


def _make_session_lines(rng):
    header = ["user_id", "visit_date", "page_views", "bounce_rate", "session_duration"]
    raw_values = {
        "user_id": [
            "",
            "guest",
            "9223372036854775808",
            '" 3 "',
            "-1",
            *map(str, range(20)),
        ],
        "visit_date": [
            "",
            "2024-02-30",
            "2024-8-1",
            '"2024-08-02"',
            *["2024-08-01"] * 12,
        ],
        "page_views": ["", "+1", "1.0", "2147483648", "٣", " 007 ", *["2"] * 14],
        "bounce_rate": ['""', ".5", "1e-3", '"0,5"', "NaN", "1", *["0.25"] * 14],
        "session_duration": ['"6', "6,7", '6"', "\t6", "-0", *["60"] * 14],
        "note": ["", '"a, ""b"""', "é"],
    }
    columns_by_file = {
        "a.csv": header,
        "a.csv.1": header[::-1],
        "b + c%.csv": ["note", *header],
        "lacking.csv": header[:-1],
        "twice.csv": [*header, "user_id"],
        "without_header.csv": header,
    }
    rows = []
    for file_name, columns in columns_by_file.items():
        body = [
            ",".join(rng.choice(raw_values[name]) for name in columns)
            for _ in range(70)
        ]
        lines = [",".join(columns), ",".join(columns), "", " ", *body]
        line_ending = rng.choice(["", "\r"])
        rows += [
            {"file_name": file_name, "line_no": n, "line": line + line_ending}
            for n, line in enumerate(lines, start=1)
        ]
    return [
        row
        for row in rows
        if (row["file_name"], row["line_no"]) != ("without_header.csv", 1)
    ]
