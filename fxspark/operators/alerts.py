"""Match daily rate changes against subscribers' alert rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import in_date_range
from fxspark.functions.rates import is_finite_positive
from fxspark.operators.skew import salt
from fxspark.schemas import KEY, PAIR

DIRECTIONS = ("up", "down", "both")


def match_alert_rules(analysis: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and date on which the pair moved by at least the rule's threshold.

    Rules with an unknown direction, or a threshold that isn't finite and positive, never fire.

    Rules are skewed towards a few pairs, so each pair's rules are salted into buckets. A change
    is replicated only to the buckets whose minimum threshold it meets.
    """
    change = F.col("daily_change_pct")
    direction = F.col("direction")
    valid_rules = rules.filter(
        direction.isin(*DIRECTIONS) & is_finite_positive(F.col("threshold_pct"))
    )
    salted = valid_rules.withColumn("salt", salt("rule_id"))
    buckets = salted.groupBy(*PAIR, "salt").agg(
        F.min("threshold_pct").alias("lowest_threshold")
    )
    candidates = (
        analysis.select(*KEY, "rate", change)
        .join(buckets, list(PAIR))
        .filter(F.abs(change) >= F.col("lowest_threshold"))
    )
    return (
        candidates.join(salted, [*PAIR, "salt"])
        .filter(F.abs(change) >= F.col("threshold_pct"))
        .filter(direction.isin("both", F.when(change > 0, "up").otherwise("down")))
        .filter(in_date_range(F.col("date"), F.col("active_from"), F.col("active_to")))
        .select("rule_id", "date", "recipient", *PAIR, "rate", change)
    )


def alert_digests(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by recipient and date, so that a volatile day sends only one message.

    Each row has the ``alerts`` and ``pairs`` counts and the largest absolute change, with ties
    broken by currency code.
    """
    change = F.col("daily_change_pct")
    sort_key = F.struct((-F.abs(change)).alias("size"), *PAIR, change)
    return (
        alerts.groupBy("recipient", *KEY, change)
        .count()
        .groupBy("recipient", "date")
        .agg(
            F.sum("count").alias("alerts"),
            F.count("*").alias("pairs"),
            F.min(sort_key).alias("largest"),
        )
        .select("*", "largest.*")
        .drop("largest", "size")
    )
