"""Definitions of the workflows' warehouse tables, including their keys and partitioning."""

from fxspark.schemas import KEY, PAIR
from fxspark.sources.warehouse import Partitioning, Table, partition_by_month

# Tables overwritten by the daily refresh. The two rate-level tables buffer upserts and are
# partitioned by month, so backfills rewrite and date slicers read only the relevant partitions.
SNAPSHOT = Table("currency_exchange_rates")
BRONZE = Table("bronze_exchange_rates")
SILVER = Table(
    "silver_exchange_rates",
    KEY,
    partition_by_month("date"),
    buffered=True,
    indexed_by=PAIR,
)
ANALYSIS = Table(
    "gold_currency_analysis", KEY, partition_by_month("date"), buffered=True
)
SUMMARY = Table("gold_currency_summary", PAIR)
LATEST_RATES = Table("gold_latest_exchange_rates", PAIR)
MOVERS = Table("gold_daily_movers", PAIR)

MARTS = (SUMMARY, LATEST_RATES, MOVERS)
GOLD_TABLES = (ANALYSIS, *MARTS)
HISTORY_TABLES = (BRONZE, SILVER, *GOLD_TABLES)

# Partial sums and the latest record for each pair and month, merged to build the per-pair marts.
PAIR_MONTHS = Table(
    "pair_month_sums",
    (*PAIR, "month_start"),
    partition_by_month("month_start"),
    buffered=True,
)

# Reader names for incremental loads: silver to gold, and gold to the per-pair marts.
GOLD_READER, MARTS_READER = "gold", "marts"

# Audit results by run time and feed.
EXTRACT_AUDITS = Table("refresh_audits")
RESPONSE_AUDITS = Table("response_audits")

# Auxiliary outputs of the batch jobs.
RESPONSE_LOG = Table("api_responses")
EXTRACTED = Table("extracted_rates")
REQUEST_OUTCOMES = Table("request_outcomes")
VERDICTS = Table("delivery_verdicts")
UNANSWERED = Table("unanswered_requests")
CLEAN_RATES = Table("clean_exchange_rates", KEY)
REJECTED = Table("rejected_rate_rows")
ALERTS = Table("large_move_alerts")

# Tables maintained by the streaming jobs.
_BY_BATCH = Partitioning("batch", "batch_id")
STREAMED_BRONZE = Table("bronze_streamed_rates")
NEW_VALUES = Table("new_rate_values", partitioning=_BY_BATCH)
MOVER_BUCKETS = 8
ACTIVE_ALERTS = Table("standing_alerts", KEY, partition_by_month("date"), buffered=True)
FEED_QUALITY = Table(
    "daily_feed_quality", ("received_on", "base"), partition_by_month("received_on")
)
NEW_PAYMENTS = Table("new_payments")
PAYMENT_TOTALS = Table(
    "payment_totals",
    ("company_id", "home_currency", "month_start"),
    partition_by_month("month_start"),
)


def current_movers_table(num_buckets: int = MOVER_BUCKETS) -> Table:
    """Return the streaming movers table, hash-partitioned by pair into `num_buckets` buckets."""
    if num_buckets < 1:
        raise ValueError("There must be at least one bucket.")
    by_bucket = Partitioning("bucket", f"pmod(hash(base, quote), {num_buckets:d})")
    return Table("current_movers", PAIR, by_bucket, buffered=True)
