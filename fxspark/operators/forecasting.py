"""Forecasts of rates: simple baselines, per-pair trends and one model across all pairs."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.rates import is_finite_positive, row_median
from fxspark.operators.changes import (
    WEEK_RECORDS,
    pair_date_window,
    lag_rate,
    latest_n_records,
)
from fxspark.schemas import KEY, PAIR
from fxspark.session import materialize_with

# A forecast needs this many earlier records of its pair.
MIN_HISTORY = WEEK_RECORDS + 1

FEATURES = ("step_1", "step_2", "step_3", "jump")

# A move is ordinary up to this multiple of the pair's recent median move, plus a floor
# that keeps the first small move of a flat pair from counting as a jump.
_OUTLIER_MULTIPLIER = 6
_MIN_OUTLIER_THRESHOLD = 0.005


@dataclass(frozen=True)
class NextRateModel:
    """The expected logarithmic change to the next record, as weights of `FEATURES`."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Append `predicted_rate` to rows from `forecast_examples`."""
        change = sum(
            weight * F.col(name) for weight, name in zip(self.weights, FEATURES)
        )
        forecast = F.col("previous_rate") * F.exp(change)
        usable = F.when(is_finite_positive(forecast), forecast).otherwise(
            F.col("previous_rate")
        )
        return examples.withColumn("predicted_rate", usable)


def backtest_baselines(rates: DataFrame) -> DataFrame:
    """Per pair, the mean percentage error of three simple forecasts of each next record.

    ``last`` repeats the previous rate, ``mean`` averages the seven previous rates, and
    ``drift`` continues their average step.
    """
    previous = lag_rate()
    oldest = lag_rate(MIN_HISTORY)
    methods = {
        "last": previous,
        "mean": F.avg("rate").over(pair_date_window().rowsBetween(-WEEK_RECORDS, -1)),
        "drift": previous + (previous - oldest) / WEEK_RECORDS,
    }
    rate = F.col("rate")
    errors = [
        F.avg(F.abs(F.col(name) - rate) / rate * 100).alias(name) for name in methods
    ]
    return (
        rates.withColumns(methods)
        .filter(F.col("drift").isNotNull())
        .groupBy(*PAIR)
        .agg(F.count("*").alias("forecasts"), *errors)
        .unpivot([*PAIR, "forecasts"], list(methods), "method", "mean_error_pct")
        .select(*PAIR, "method", "forecasts", "mean_error_pct")
    )


def project_trend(rates: DataFrame, records: int = 30, days: int = 7) -> DataFrame:
    """Extend each pair's recent trend over the `days` days after its last record.

    The trend is the least-squares line of the log rate against the calendar, over the newest
    `records` records. Pairs with fewer than `MIN_HISTORY` records are left out.
    """
    whole_pair = Window.partitionBy(*PAIR)
    # Measuring from the newest record keeps the sums small and a constant series exact.
    level = F.log("rate") - F.log("last_rate")
    day = F.datediff("date", "last_date")
    ahead = F.col("days_ahead")
    growth = F.exp(F.col("intercept") + F.col("slope") * ahead)
    return (
        latest_n_records(rates, records)
        .withColumns(
            {
                "last_date": F.max("date").over(whole_pair),
                "last_rate": F.max_by("rate", "date").over(whole_pair),
            }
        )
        .groupBy(*PAIR, "last_date", "last_rate")
        .agg(
            F.count("*").alias("records"),
            F.regr_slope(level, day).alias("slope"),
            F.regr_intercept(level, day).alias("intercept"),
        )
        .filter(F.col("records") >= MIN_HISTORY)
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .select(
            *PAIR,
            ahead,
            F.date_add("last_date", ahead).alias("forecast_date"),
            (F.col("last_rate") * growth).alias("forecast_rate"),
        )
    )


def build_forecast_features(rates: DataFrame) -> DataFrame:
    """Every record with enough history, with `FEATURES` taken from earlier records only.

    The steps are the last three logarithmic moves if they were ordinary; these tend to
    continue. `jump` is how far an outlying previous rate lies from the recent level; such
    rates are mostly wrong and revert. `target` is the move that followed, or null if that
    rate is itself an outlier, which nothing could have foretold.
    """
    levels = [F.col(f"level_{back}") for back in range(MIN_HISTORY + 1)]
    steps = [later - earlier for later, earlier in zip(levels, levels[1:])]
    limit = F.col("limit")
    recent_level = F.col("recent_level")
    jump = levels[1] - recent_level

    def ordinary(move: Column) -> Column:
        return F.abs(move) <= limit

    is_foreseeable = ordinary(steps[0]) | ordinary(levels[0] - recent_level)
    return (
        rates.withColumn("level_0", F.log("rate"))
        .select(
            *KEY,
            "rate",
            "level_0",
            lag_rate().alias("previous_rate"),
            *(
                F.lag("level_0", back).over(pair_date_window()).alias(f"level_{back}")
                for back in range(1, MIN_HISTORY + 1)
            ),
        )
        .filter(levels[MIN_HISTORY].isNotNull())
        .withColumns(
            {
                "limit": row_median(*map(F.abs, steps[1:])) * _OUTLIER_MULTIPLIER
                + _MIN_OUTLIER_THRESHOLD,
                "recent_level": row_median(*levels[1:4]),
            }
        )
        .select(
            *KEY,
            "rate",
            "previous_rate",
            *(
                F.when(ordinary(steps[back]), steps[back])
                .otherwise(0.0)
                .alias(f"step_{back}")
                for back in (1, 2, 3)
            ),
            F.when(ordinary(jump), 0.0).otherwise(jump).alias("jump"),
            F.when(is_foreseeable, steps[0]).alias("target"),
        )
    )


def train_next_rate_model(examples: DataFrame) -> NextRateModel:
    """Fit one linear model to the examples of all pairs, of which there must be some. Runs jobs."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LinearRegression(
        labelCol="target", fitIntercept=False, solver="normal"
    )
    fitted = regression.fit(assembler.transform(examples.dropna(subset="target")))
    # Rounding hides the order in which tasks added up their sums, so that reruns agree.
    return NextRateModel(
        tuple(round(float(weight), 6) for weight in fitted.coefficients)
    )


def forecast_next_rates(rates: DataFrame, train_before: date) -> DataFrame:
    """Train on the rates dated before `train_before` and forecast all later ones. Runs jobs.

    Without any move to learn from, the forecast is the previous rate.
    """
    is_training = F.col("date") < train_before
    examples, found = materialize_with(
        build_forecast_features(rates),
        moves=F.count_if(is_training & (F.col("target") != 0)),
    )
    training = examples.filter(is_training)
    model = train_next_rate_model(training) if found["moves"] else NextRateModel()
    forecasts = model.predict(examples.filter(~is_training))
    return forecasts.select(*KEY, "rate", "previous_rate", "predicted_rate")


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row with the mean absolute log error of the model and of repeating the previous rate."""

    def error(forecast: str) -> Column:
        return F.avg(F.abs(F.log(forecast) - F.log("rate")))

    return forecasts.agg(
        F.count("*").alias("forecasts"),
        error("predicted_rate").alias("model_error"),
        error("previous_rate").alias("baseline_error"),
    )
