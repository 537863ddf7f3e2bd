"""Rates between other currencies, as implied by their rates against the euro."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.rates import percent_change
from fxspark.schemas import EURO, KEY
from fxspark.session import materialize


def derive_cross_rates(
    rates: DataFrame, new_bases: Sequence[str], pivot: str = EURO
) -> DataFrame:
    """The rates of `new_bases` against all other currencies, from the `pivot` rates of each day.

    Nothing is carried over from other days, and delivered rates of other bases are ignored.
    Runs a job.
    """
    quoted = materialize(_get_pivot_currency_rates(rates, pivot))
    itself = quoted.select(
        "date", F.lit(pivot).alias("currency"), F.lit(1.0).alias("units")
    )
    per_pivot = quoted.unionByName(itself.distinct())
    # One row per new base and calendar day at most, whatever the volume.
    bases = F.broadcast(
        per_pivot.filter(F.col("currency").isin(*new_bases)).select(
            "date", F.col("currency").alias("base"), F.col("units").alias("base_units")
        )
    )
    return (
        per_pivot.withColumnRenamed("currency", "quote")
        .join(bases, "date")
        .filter(F.col("base") != F.col("quote"))
        .select(*KEY, (F.col("units") / F.col("base_units")).alias("rate"))
    )


def find_cross_rate_deviations(
    rates: DataFrame, tolerance_pct: float = 0.5, pivot: str = EURO
) -> DataFrame:
    """The rates of other bases that stray from what the `pivot` rates of the same day imply.

    A rate quoted in the pivot currency is thereby checked against its inverse.
    """
    quoted = _get_pivot_currency_rates(rates, pivot)
    bases = quoted.toDF("date", "base", "base_units")
    quotes = quoted.toDF("date", "quote", "quote_units")
    quote_units = F.when(F.col("quote") == pivot, 1.0).otherwise(F.col("quote_units"))
    deviation = percent_change(F.col("rate"), F.col("implied_rate"))
    return (
        rates.filter(F.col("base") != pivot)
        .join(bases, ["base", "date"])
        .join(quotes, ["quote", "date"], "left")
        .select(*KEY, "rate", (quote_units / F.col("base_units")).alias("implied_rate"))
        .withColumn("deviation_pct", deviation)
        .filter(F.abs("deviation_pct") > tolerance_pct)
    )


def _get_pivot_currency_rates(rates: DataFrame, pivot: str) -> DataFrame:
    """Per date and other currency, its `units` per unit of the pivot currency."""
    return rates.filter((F.col("base") == pivot) & (F.col("quote") != pivot)).select(
        "date", F.col("quote").alias("currency"), F.col("rate").alias("units")
    )
