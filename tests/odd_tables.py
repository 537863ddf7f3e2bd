"""Small synthetic input tables covering malformed data and edge cases."""

import json
import math
import random
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
WHOLE = pa.int64()
DAY = pa.date32()
NUMBER = pa.float64()
FEED_COLUMNS = dict(
    ingest_seq=WHOLE,
    base=TEXT,
    date=TEXT,
    quote=TEXT,
    rate=NUMBER,
    received_at=TIMESTAMP,
)
TABLE_COLUMNS = {
    "rate_feed": FEED_COLUMNS,
    "latest_feed": FEED_COLUMNS,
    "api_responses": dict(
        response_id=WHOLE,
        request_id=WHOLE,
        kind=TEXT,
        base=TEXT,
        quotes=pa.list_(TEXT),
        from_date=DAY,
        requested_at=TIMESTAMP,
        status_code=pa.int32(),
        body=TEXT,
    ),
    "payments": dict(
        payment_id=WHOLE,
        company_id=WHOLE,
        kind=TEXT,
        home_currency=TEXT,
        currency=TEXT,
        amount=pa.decimal128(18, 2),
        booked_on=DAY,
        settled_on=DAY,
        recorded_at=TIMESTAMP,
        memo=TEXT,
    ),
    "alert_rules": dict(
        rule_id=WHOLE,
        recipient=TEXT,
        base=TEXT,
        quote=TEXT,
        direction=TEXT,
        threshold_pct=NUMBER,
        active_from=DAY,
        active_to=DAY,
    ),
    "saved_views": dict(
        view_id=WHOLE, base=TEXT, quotes=pa.list_(TEXT), start_date=DAY, end_date=DAY
    ),
    "rate_reviews": dict(review_id=WHOLE, ingest_seq=WHOLE, is_error=pa.bool_()),
}

FIRST_DAY = date(2024, 12, 10)
LAST_DAY = date(2025, 5, 31)
BAD_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-1-5",
    "05/01/2025",
    "20250105",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05T00:00:00Z",
    "２０２５－０１－０５",
    "0000-01-01",
    "+2025-01-05",
    "no fixing " * 200,
)
BAD_RATES = (None, 0.0, -1.5, math.nan, math.inf, -math.inf)

# Base, quote, initial rate, daily volatility and the fraction of days that have a rate.
PAIRS = (
    ("EUR", "USD", 1.1, 0.01, 1.0),
    ("EUR", "GBP", 0.85, 0.005, 0.7),
    ("EUR", "JPY", 160.0, 0.02, 0.5),
    ("EUR", "CHF", 0.95, 0.0, 0.7),
    ("EUR", "EUR", 1.0, 0.0, 0.2),
    ("EUR", "usd", 1.1, 0.01, 0.04),
    ("EUR", "USD ", 1.1, 0.01, 0.05),
    ("EUR", "", 2.0, 0.0, 0.3),
    ("EUR", "ＵＳＤ", 2.0, 0.0, 0.3),
    ("EUR", "😀", 2.0, 0.0, 0.3),
    ("EUR", "L" * 40_000, 3.0, 0.01, 0.01),
    ("USD", "EUR", 0.9, 0.01, 0.6),
    ("USD", "JPY", 145.0, 0.01, 0.6),
    ("CHF", "PEG1", 7.0, 0.0001, 0.6),
    ("PEG2", "PEG1", 0.3, 0.0001, 0.6),
    ("FAR1", "FAR2", 0.00002, 0.0, 0.4),
)
CODES = (None, "EUR", "EUR", "USD", "USD", "GBP", "JPY", "usd", "USD ", "", "NONE")


def write_table(path, name, rows):
    schema = pa.schema(TABLE_COLUMNS[name].items())
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_all(output_dir):
    rng = random.Random(7)
    history = _generate_history(rng)
    recent_rows = [row for row in history if (row[2] or "") >= "2025-05-27"]
    latest_rows = [
        (*row[:4], 9.0, row[5]) if row[0] % 5 == 0 else row for row in recent_rows
    ]
    latest_rows += [
        (-n, "EUR", "2025-06-01", code, 1.0, _utc_timestamp(LAST_DAY))
        for n, code in enumerate(CODES, 1)
    ]
    tables = {
        "rate_feed": history,
        "latest_feed": latest_rows,
        "api_responses": _generate_responses(rng, history),
        "payments": _generate_payments(rng),
        "alert_rules": _generate_alert_rules(rng),
        "saved_views": _views(rng),
        "rate_reviews": [
            (n, n * 3 % 900, rng.choice((True, False, None))) for n in range(400)
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def write_empty(output_dir):
    for name in TABLE_COLUMNS:
        write_table(output_dir / f"{name}.parquet", name, [])


def _utc_timestamp(day, hour=6):
    return datetime.combine(day, time(hour), timezone.utc)


def _random_date(rng, null_probability=0.1):
    day = FIRST_DAY + timedelta(days=rng.randrange(-20, 200))
    candidates = (day, day, day.replace(day=1), day.replace(day=1) - timedelta(days=1))
    return None if rng.random() < null_probability else rng.choice(candidates)


def _generate_history(rng):
    deliveries = []
    for base, quote, rate, volatility, coverage in PAIRS:
        for offset in range((LAST_DAY - FIRST_DAY).days + 1):
            day = FIRST_DAY + timedelta(days=offset)
            rate = float(f"{rate * (1 + rng.gauss(0, volatility)):.5g}")
            if rng.random() > coverage or (quote == "JPY" and day.month == 2):
                continue
            values = [rate]
            if volatility and rng.random() < 0.2:
                values += rng.choices((rate, rate * 10, rate * 1.03, *BAD_RATES), k=3)
            for revision, value in enumerate(values):
                delay_days = rng.choice((0, 1, 1, 1, 1, 3, 40)) + 9 * revision
                received_at = _utc_timestamp(
                    day + timedelta(days=delay_days), rng.choice((0, 8, 8, 23))
                )
                deliveries.append((base, day.isoformat(), quote, value, received_at))
    received_at = _utc_timestamp(date(2025, 3, 3))
    deliveries += [("EUR", date_str, "USD", 1.0, received_at) for date_str in BAD_DATES]
    deliveries += [
        (None, "2025-01-05", code, 1.0, received_at) for code in ("USD", "USD", None)
    ]
    deliveries += [
        ("BAD", "2025-01-05", "ONLY", rate, received_at) for rate in BAD_RATES
    ]
    deliveries += [
        ("OLD", date_str, "RATE", 1.5, received_at)
        for date_str in ("1999-12-31", "2000-02-29")
    ]
    deliveries += [("OLD", "0001-01-01", "FIRST", 2.0, received_at)]
    deliveries += [("NEW", "9999-12-31", "LAST", 2.0, received_at)]
    # ingest_seq mostly follows received_at, with some rows out of order.
    deliveries.sort(key=lambda row: row[4] + timedelta(days=rng.choice((0, 0, 0, 30))))
    feed_rows = [(seq, *row) for seq, row in enumerate(deliveries)]
    feed_rows += rng.sample(feed_rows, 60)
    rng.shuffle(feed_rows)
    return feed_rows


def _generate_responses(rng, history):
    json_safe_rows = [row for row in history if row[4] is None or math.isfinite(row[4])]
    edge_case_records = (
        {},
        {"base": "EUR", "date": "2025-01-07", "quote": "USD", "rate": "1.5"},
        {"base": "EUR", "date": "2025-01-08", "quote": "USD", "rate": 163},
        {"base": "EUR", "date": "2025-01-09", "quote": "USD", "rate": True},
        {"base": 7, "date": 20250107, "quote": ["USD"], "rate": {"value": 1}},
        {
            "base": "EUR",
            "date": "2025-01-10",
            "quote": "GBP",
            "rate": 1e-7,
            "meta": {"rate": 2},
        },
    )

    def make_valid_body():
        records = [
            dict(zip(("base", "date", "quote", "rate"), row[1:5]))
            for row in rng.sample(json_safe_rows, rng.choice((0, 3, 40, 40)))
        ]
        records += rng.sample(edge_case_records, 2) + records[:2]
        return json.dumps(
            records, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
        )

    truncated_body = make_valid_body()[:-3]
    invalid_bodies = (
        None,
        "",
        truncated_body,
        "<html>",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}] x",
        "null",
    )
    response_ids, responses = count(1), []
    for request_id in range(120):
        kind = ("history", "latest")[request_id % 2]
        for _ in range(rng.choice((1, 1, 2, 3))):
            body = rng.choice(
                (make_valid_body(), make_valid_body(), make_valid_body(), "[]")
            )
            body = rng.choice(invalid_bodies) if rng.random() < 0.25 else body
            params = (
                rng.choice(("EUR", "EUR", "USD")),
                rng.choices(CODES, k=rng.randrange(9)),
                _random_date(rng, 0.3) if kind == "history" else None,
            )
            status = rng.choice((*[200] * 7, 404, 503, None))
            responses.append(
                (
                    next(response_ids),
                    request_id,
                    kind,
                    *params,
                    _utc_timestamp(LAST_DAY),
                    status,
                    body,
                )
            )
    return responses


def _generate_payments(rng):
    rows = [
        (
            payment_id,
            rng.choice((1, 1, 2, 3)),
            rng.choice(("revenue", "payment", None)),
            rng.choice((None, "EUR", "EUR", "EUR", "USD", "OLD")),
            rng.choice((*CODES, "RATE")),
            rng.choice(
                (None, Decimal(0), *[Decimal(rng.randrange(-(10**7), 10**7)) / 100] * 6)
            ),
            _random_date(rng),
            _random_date(rng, 0.3),
            _utc_timestamp(LAST_DAY),
            None,
        )
        for payment_id in range(900)
    ]
    return rows + rng.sample(rows, 50)


def _generate_alert_rules(rng):
    return [
        (
            rule_id,
            f"desk-{rule_id % 7}",
            rng.choice((None, "EUR", "EUR", "USD")),
            rng.choice(CODES),
            rng.choice(("up", "down", "both", "both", "UP", None)),
            rng.choice((0.5, 1.0, 1.0, 3.0, *BAD_RATES[:5])),
            _random_date(rng, 0.6),
            _random_date(rng, 0.6),
        )
        for rule_id in range(200)
    ]


def _views(rng):
    return [
        (
            view_id,
            rng.choice((None, "EUR", "EUR", "USD", "OLD")),
            rng.choice((None, [], [None], rng.choices(CODES, k=4))),
            _random_date(rng, 0.3),
            _random_date(rng, 0.3),
        )
        for view_id in range(150)
    ]
