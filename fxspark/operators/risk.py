"""Risk metrics: volatility, drawdowns, anomalies and correlations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.rates import percent_change
from fxspark.operators.changes import pair_date_window
from fxspark.schemas import EURO, KEY, MAJOR_QUOTES, PAIR

# Minimum weight within a block of `compute_ewma_volatility`; large enough to avoid underflow.
_MIN_WEIGHT = 1e-100

# The rank error of a quantile estimate is at most the number of values divided by this.
_QUANTILE_ACCURACY = 5_000


def compute_rolling_volatility(analysis: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the moving average of rates and the rolling standard deviation of daily changes.

    Each metric is null until its window contains `window_size` values.
    """
    rolling_window = pair_date_window().rowsBetween(1 - window_size, 0)
    row_number = F.row_number().over(pair_date_window())
    return analysis.select(
        *KEY,
        "rate",
        F.when(row_number >= window_size, F.avg("rate").over(rolling_window)).alias(
            "moving_average"
        ),
        F.when(
            row_number > window_size,
            F.stddev_samp("daily_change_pct").over(rolling_window),
        ).alias("volatility_pct"),
    )


def compute_ewma_volatility(analysis: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted volatility of daily changes over the full history.

    The variance is seeded with the first squared change and then updated as
    ``decay * previous_variance + (1 - decay) * change**2``.

    This recurrence equals a running sum of weighted squares, but the weights would underflow on
    a long series. They are therefore reset for each block of a few thousand records, and the
    totals of completed blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_size = max(1, int(math.log(_MIN_WEIGHT, decay)))
    index = F.col("index")
    remaining_in_block = block_size - 1 - index % block_size
    weight = F.pow(F.lit(decay), remaining_in_block)
    term = (
        F.when(index == 0, 1.0).otherwise(1 - decay)
        * F.pow("daily_change_pct", 2)
        * weight
    )
    # Both windows require rows ordered by pair, block and date, so they share one sort.
    block_window = (
        Window.partitionBy(*PAIR, "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("block", "date")
    block_totals = F.collect_list(
        F.when(remaining_in_block == 0, F.col("block_sum"))
    ).over(pair_window.rowsBetween(Window.unboundedPreceding, -1))
    prior_blocks_sum = F.aggregate(
        "block_totals", F.lit(0.0), lambda acc, total: (acc + total) * decay**block_size
    )
    variance = (prior_blocks_sum + F.col("block_sum")) / weight
    return (
        analysis.filter(F.col("daily_change_pct").isNotNull())
        .withColumn("index", F.row_number().over(pair_date_window()) - 1)
        .withColumn("block", F.floor(index / block_size))
        .withColumn("block_sum", F.sum(term).over(block_window))
        .withColumn("block_totals", block_totals)
        .select(*KEY, F.sqrt(variance).alias("volatility_pct"))
    )


def compute_max_drawdown(rates: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and recovery dates.

    Ties resolve to the earliest date. A pair with no drawdown gets 0 and null dates.
    """
    rate = F.col("rate")
    rate_date = F.col("date")
    max_drawdown = F.col("worst")
    drawdown = F.struct(
        percent_change(rate, F.col("peak")).alias("pct"), rate_date, F.col("peak")
    )
    has_drawdown = max_drawdown["pct"] < 0
    has_recovered = (rate_date > max_drawdown["date"]) & (rate >= max_drawdown["peak"])
    return (
        rates.withColumn(
            "peak",
            F.max(rate).over(
                pair_date_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy(*PAIR)))
        .groupBy(*PAIR)
        .agg(
            F.min(max_drawdown["pct"]).alias("drawdown_pct"),
            F.min(
                F.when(has_drawdown & (rate == max_drawdown["peak"]), rate_date)
            ).alias("peak_date"),
            F.min(F.when(has_drawdown, max_drawdown["date"])).alias("trough_date"),
            F.min(F.when(has_drawdown & has_recovered, rate_date)).alias(
                "recovery_date"
            ),
        )
    )


def detect_rate_anomalies(
    analysis: DataFrame, window_size: int = 20, limit: float = 4
) -> DataFrame:
    """Return daily changes whose absolute z-score exceeds `limit`.

    The baseline is the previous `window_size` changes. Rows with an incomplete or constant
    baseline are not scored.
    """
    change = F.col("daily_change_pct")
    baseline_window = pair_date_window().rowsBetween(-window_size, -1)
    mean = F.avg(change).over(baseline_window)
    stddev = F.stddev_samp(change).over(baseline_window)
    # Only a pair's first record has a null change.
    has_full_baseline = F.row_number().over(pair_date_window()) > window_size + 1
    z_score = F.when(has_full_baseline, F.try_divide(change - mean, stddev))
    scored = analysis.select(*KEY, "rate", change, z_score.alias("z_score"))
    return scored.filter((F.abs("z_score") > limit) & ~F.isnan("z_score"))


def compute_basket_correlations(
    analysis: DataFrame,
    base: str = EURO,
    quotes: Sequence[str] = MAJOR_QUOTES,
    min_dates: int = 20,
) -> DataFrame:
    """Correlate each pair's daily changes with those of each benchmark pair.

    The benchmarks are `base` against `quotes`. A correlation requires `min_dates` shared dates
    and is null if either series is constant over those dates.
    """
    changes = analysis.select(*KEY, "daily_change_pct").dropna(
        subset="daily_change_pct"
    )
    # There is at most one row per benchmark and date, regardless of data volume. Broadcasting them
    # keeps the changes partitioned by pair, so the aggregation needs no further shuffle.
    benchmarks = F.broadcast(
        changes.filter((F.col("base") == base) & F.col("quote").isin(*quotes)).select(
            "date",
            F.col("quote").alias("benchmark_quote"),
            F.col("daily_change_pct").alias("benchmark_pct"),
        )
    )
    change = F.col("daily_change_pct")
    benchmark_change = F.col("benchmark_pct")
    # `corr` would raise a divide-by-zero error on a constant series.
    correlation = F.try_divide(
        F.covar_pop(change, benchmark_change),
        F.stddev_pop(change) * F.stddev_pop(benchmark_change),
    )
    return (
        changes.join(benchmarks, "date")
        .groupBy(*PAIR, "benchmark_quote")
        .agg(F.count("*").alias("shared_dates"), correlation.alias("correlation"))
        .filter(F.col("shared_dates") >= min_dates)
    )


def estimate_change_quantiles(analysis: DataFrame) -> DataFrame:
    """Count daily changes per base and estimate their 1st, 50th and 99th percentiles."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "daily_change_pct", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        analysis.filter(F.col("daily_change_pct").isNotNull())
        .groupBy("base")
        .agg(
            F.count("*").alias("changes"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
