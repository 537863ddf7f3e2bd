"""Streaming currency conversion and monthly aggregation of payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxspark import tables
from fxspark.operators.conversion import CURRENCY_COLUMNS, compute_monthly_cash_flows
from fxspark.schemas import PAIR
from fxspark.sources.warehouse import STORED, Warehouse
from fxspark.streaming.runner import deduplicate_stream, start_foreach_batch

_REQUIRED_COLUMNS = (
    "payment_id",
    "company_id",
    "home_currency",
    "currency",
    "amount",
    "booked_on",
)
_TOTAL_COLUMNS = ("payment_count", "inflow", "outflow")


def keep_payment_totals(
    payments: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each company's monthly inflow and outflow, converted using the cleaned `rates`.

    Payments are deduplicated however late a duplicate arrives. Each total records the ID of the
    last batch added to it, which makes replays idempotent. Every batch reads `rates`, so pass
    a materialized table.
    """

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that repeated reads don't rerun the stateful deduplication.
        warehouse.replace(tables.NEW_PAYMENTS, batch_df)
        staged_payments = warehouse.read(tables.NEW_PAYMENTS)
        currency_pairs = (
            staged_payments.select(*CURRENCY_COLUMNS).toDF(*PAIR).distinct()
        )
        cash_flows = compute_monthly_cash_flows(
            staged_payments, rates.join(currency_pairs, list(PAIR), "left_semi")
        )
        batch_totals = cash_flows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        running_totals = {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in _TOTAL_COLUMNS
        }
        changes = (
            warehouse.beside_stored(tables.PAYMENT_TOTALS, batch_totals)
            .filter(F.isnull(STORED) | (F.col("stored.batch_id") < batch_id))
            .withColumns(running_totals)
        )
        warehouse.merge(tables.PAYMENT_TOTALS, changes)

    new_payments = deduplicate_stream(payments.select(*_REQUIRED_COLUMNS).dropna())
    return start_foreach_batch(
        new_payments, warehouse, tables.PAYMENT_TOTALS, upsert_totals, trigger_interval
    )
