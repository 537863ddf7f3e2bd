"""Sorting pairs into kinds of behaviour, such as pegged, calm, drifting and volatile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.schemas import PAIR
from fxspark.session import materialize_with

SHARE_COLUMNS = ("flat_share", "up_share", "wild_share")


def behaviour_profiles(
    analysis: DataFrame, min_changes: int = 20, wild_pct: float = 1
) -> DataFrame:
    """Per pair, the shares of its daily changes that are zero, upward, and beyond `wild_pct`."""
    change = F.col("daily_change_pct")
    tests = (change == 0, change > 0, F.abs(change) > wild_pct)
    shares = [
        F.avg(test.cast("int")).alias(name) for name, test in zip(SHARE_COLUMNS, tests)
    ]
    return (
        analysis.groupBy(*PAIR)
        .agg(F.count(change).alias("changes"), *shares)
        .filter(F.col("changes") >= min_changes)
        .drop("changes")
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Append a `cluster_id` by k-means over the unscaled shares. Runs jobs.

    Clusters are numbered from the flattest down, so that the numbers mean the same from
    run to run.
    """
    profiles, found = materialize_with(profiles, pairs=F.count("*"))
    if not found["pairs"]:
        return profiles.withColumn("cluster_id", F.lit(0))
    points = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    # The block solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(k=clusters, seed=seed, tol=1e-3, solver="row").fit(points)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    flattest_first = sorted(centres, reverse=True)
    numbers = F.lit([flattest_first.index(centre) for centre in centres])
    cluster_id = F.get(numbers, F.col("prediction"))
    return model.transform(points).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )
