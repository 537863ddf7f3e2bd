"""What companies stand to lose on their open foreign-currency positions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.operators.changes import pair_date_window, previous_rate
from fxspark.operators.conversion import (
    LEDGER_KEY,
    CURRENCY_COLUMNS,
    compute_open_exposure,
)
from fxspark.operators.skew import salted_join
from fxspark.session import materialize


def value_at_risk(
    bookings: DataFrame,
    rates: DataFrame,
    closing_day: date,
    days: int = 365,
    tail_pct: int = 5,
    max_gap_days: int = 5,
) -> DataFrame:
    """The one-day loss that each company's open `bookings` risk, by historical simulation.

    Each date in the `days` up to `closing_day` is a scenario that applies that date's moves to
    all positions of a company at once, so that opposite positions offset each other. Of the
    worst `tail_pct` percent of its scenarios, `value_at_risk` is the mildest loss and
    `expected_shortfall` the mean loss. Both are null if there are too few scenarios to fill the
    tail with one. Positions without a rate are left out. Runs jobs.

    Two kinds of move aren't one day's market move, and count as none: those to or from one of the
    `spikes`, and those over more than `max_gap_days`. `spike_moves` and `gap_moves` say how many
    there were. Positions are valued at their last rate that isn't a spike.
    """
    judged = materialize(flag_spikes(rates.filter(F.col("date") <= closing_day)))
    positions = compute_open_exposure(
        bookings, judged.filter("NOT is_spike"), closing_day
    )
    valued = materialize(
        positions.select("company_id", *CURRENCY_COLUMNS, "home_value").dropna()
    )
    at_spike = F.col("is_spike") | F.lag("is_spike").over(pair_date_window())
    over_gap = F.datediff("date", F.lag("date").over(pair_date_window())) > max_gap_days
    moves = (
        previous_rate(judged)
        .withColumn(
            "kind", F.when(at_spike, "spike").when(over_gap, "gap").otherwise("market")
        )
        .filter(
            F.col("previous_rate").isNotNull()
            & (F.col("date") > closing_day - timedelta(days))
        )
        .select(
            "base", "quote", "date", "kind", 1 - F.col("previous_rate") / F.col("rate")
        )
        .toDF(*CURRENCY_COLUMNS, "date", "kind", "share_lost")
    )
    kind = F.col("kind")
    books = Window.partitionBy(*LEDGER_KEY)
    market_loss = F.when(kind == "market", F.col("home_value") * F.col("share_lost"))
    scenarios = F.count("loss").over(books)
    # A scenario is in the tail if the worse ones don't fill it yet.
    worse = F.row_number().over(books.orderBy(F.desc_nulls_last("loss"))) - 1
    in_tail = (worse * 100 < scenarios * tail_pct) & (scenarios * tail_pct >= 100)
    return (
        salted_join(valued, moves, CURRENCY_COLUMNS, ["company_id"])
        .groupBy(*LEDGER_KEY, "date")
        .agg(
            F.sum(market_loss).alias("loss"),
            F.count_if(kind == "spike").alias("spike_moves"),
            F.count_if(kind == "gap").alias("gap_moves"),
        )
        .withColumn("tail_loss", F.when(in_tail, F.col("loss")))
        .groupBy(*LEDGER_KEY)
        .agg(
            F.count("loss").alias("scenarios"),
            F.min("tail_loss").alias("value_at_risk"),
            F.avg("tail_loss").alias("expected_shortfall"),
            F.sum("spike_moves").alias("spike_moves"),
            F.sum("gap_moves").alias("gap_moves"),
        )
    )


def flag_spikes(rates: DataFrame, factor: float = 1.2) -> DataFrame:
    """Append `is_spike`: the rate is off by more than `factor` from most of its neighbours.

    These are the two records before it and the two after. A slipped point or an inverted rate
    disagrees with all of them. A lasting jump agrees with half, once two records have confirmed it.
    """
    ratios = [
        F.lag("rate", back).over(pair_date_window()) / F.col("rate")
        for back in (2, 1, -1, -2)
    ]
    votes = [
        F.when(r.isNull(), 0).when((r > factor) | (r < 1 / factor), 1).otherwise(-1)
        for r in ratios
    ]
    return rates.withColumn("is_spike", sum(votes) > 0)
