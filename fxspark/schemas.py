"""Keys, column lists and the declared schemas of the input tables."""

# A rate is the number of `quote` units that one unit of `base` buys on `date`.
PAIR = ("base", "quote")
KEY = ("base", "quote", "date")

RAW_COLUMNS = ("base", "date", "quote", "rate")
SILVER_COLUMNS = (*RAW_COLUMNS, "extracted_at")
# Silver lineage. `ingest_seq` numbers feed deliveries; `ordinal` numbers a response's observations.
LINEAGE = {
    "received_at": "timestamp",
    "ingest_seq": "bigint",
    "response_id": "bigint",
    "ordinal": "int",
}
CHANGE_COLUMNS = (
    "previous_rate",
    "daily_change_pct",
    "rate_7_days_ago",
    "change_7d_pct",
)
REQUEST_COLUMNS = ("request_id", "kind", "base", "quotes", "from_date")

# Longer quote lists are split into batches to keep response size bounded as the scope grows.
QUOTES_PER_REQUEST = 50

# The default scope: the euro against six major currencies.
EURO = "EUR"
MAJOR_QUOTES = ("USD", "GBP", "CHF", "JPY", "CAD", "AUD")

FEED_SCHEMA = (
    "ingest_seq bigint, base string, date string, quote string, rate double, "
    "received_at timestamp"
)
REQUESTS_SCHEMA = (
    "request_id bigint, kind string, base string, quotes array<string>, from_date date"
)
RESPONSES_SCHEMA = f"response_id bigint, {REQUESTS_SCHEMA}, requested_at timestamp, status_code int, body string"
PAYMENTS_SCHEMA = (
    "payment_id bigint, company_id bigint, kind string, home_currency string, currency string, "
    "amount decimal(18,2), booked_on date, settled_on date, recorded_at timestamp, memo string"
)
ALERT_RULES_SCHEMA = (
    "rule_id bigint, recipient string, base string, quote string, direction string, "
    "threshold_pct double, active_from date, active_to date"
)
SAVED_VIEWS_SCHEMA = (
    "view_id bigint, base string, quotes array<string>, start_date date, end_date date"
)
RATE_REVIEWS_SCHEMA = "review_id bigint, ingest_seq bigint, is_error boolean"

INPUT_SCHEMAS = {
    "rate_feed": FEED_SCHEMA,
    "latest_feed": FEED_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "alert_rules": ALERT_RULES_SCHEMA,
    "saved_views": SAVED_VIEWS_SCHEMA,
    "rate_reviews": RATE_REVIEWS_SCHEMA,
}
