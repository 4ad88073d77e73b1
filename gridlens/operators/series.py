"""Industry load series prepared for forecasting.

A series is one ``(area_code, level1)`` pair of daily ``total_power``.  Positions count
rows in date order, not calendar days, as the forecasters do.  Everything here is a
window partitioned by series and ordered by date: Spark plans one exchange and one
sort per series partitioning and evaluates all window functions over it.  A series
holds at most one row per calendar day, so no partition grows with the table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.functions.numbers import round2
from gridlens.schema import SERIES_KEY

FEATURES = ["day_of_week", "is_weekend", "month", "day_of_month",
            "lag_1", "lag_2", "lag_3", "lag_7", "rolling_mean_7", "rolling_std_7"]
LAGS = (1, 2, 3, 7)
ROLLING = 7
TRAIN_FRACTION = Fraction(4, 5)
SEQUENCE_STEPS = 30
MIN_POINTS = 30
HORIZON = 30


def _w(key: list[str] = SERIES_KEY):
    return Window.partitionBy(*key).orderBy("data_date")


def distinct_series(series: DataFrame) -> DataFrame:
    """Drop exact repeated rows so that each series has one row per date."""
    return series.distinct()


def train_rows(n: Column, fraction: Fraction = TRAIN_FRACTION) -> Column:
    """``floor(n * fraction)`` in exact integer arithmetic."""
    return F.floor(n * F.lit(fraction.numerator) / F.lit(fraction.denominator))


def gap_fill(series: DataFrame, value: str = "total_power", key: list[str] = SERIES_KEY) -> DataFrame:
    """Add ``value`` = the cleaned series: zeros and NULLs are missing, interior gaps are
    interpolated linearly by row position, leading gaps take the first value and
    trailing gaps the last.  A series with no value stays NULL.
    ``0, 10, 0, 0, 40, 0`` becomes ``10, 10, 20, 30, 40, 40``.
    """
    w = _w(key)
    numbered = series.withColumn("_pos", F.row_number().over(w))
    v = F.col(value)
    point = F.when(v.isNotNull() & (v != 0), F.struct(F.col("_pos").alias("p"), v.alias("v")))
    prev = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.first(point, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staged = numbered.select("*", prev.alias("_prev"), nxt.alias("_next"))
    p, a, b = F.col("_pos"), F.col("_prev"), F.col("_next")
    filled = (F.when(a.isNotNull() & b.isNotNull() & (a["p"] == b["p"]), a["v"])
              .when(a.isNotNull() & b.isNotNull(),
                    a["v"] + (b["v"] - a["v"]) * (p - a["p"]) / (b["p"] - a["p"]))
              .when(b.isNotNull(), b["v"])
              .otherwise(a["v"]))
    return staged.withColumn("value", filled).drop("_pos", "_prev", "_next")


def calendar_features(date: Column) -> list[Column]:
    """Day of week (Monday 0), weekend flag, month and day of month."""
    dow = F.weekday(date)
    return [dow.cast("int").alias("day_of_week"), (dow >= 5).cast("int").alias("is_weekend"),
            F.month(date).alias("month"), F.dayofmonth(date).alias("day_of_month")]


def forest_features(cleaned: DataFrame, value: str = "value", key: list[str] = SERIES_KEY) -> DataFrame:
    """The ten forecasting features and the target for each row with 7 earlier rows.

    Lags are the values 1, 2, 3 and 7 rows earlier; the rolling mean and sample
    standard deviation cover the 7 previous rows, excluding the current one.  Rows with
    any NULL are dropped.
    """
    w = _w(key)
    frame = w.rowsBetween(-ROLLING, -1)
    v = F.col(value)
    cols = [*key, "data_date", *calendar_features(F.col("data_date"))]
    cols += [F.lag(v, k).over(w).alias(f"lag_{k}") for k in LAGS]
    cols += [F.when(F.count(v).over(frame) == ROLLING, F.avg(v).over(frame)).alias("rolling_mean_7"),
             F.when(F.count(v).over(frame) == ROLLING, F.stddev_samp(v).over(frame)).alias("rolling_std_7"),
             v.alias("target")]
    return cleaned.select(*cols).dropna()


def time_split(df: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """Add ``split``: the first ``floor(0.8 n)`` rows of each series in date order are
    'train', the rest 'test'."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    rn = F.row_number().over(_w(key))
    return df.withColumn("split", F.when(rn <= train_rows(n), F.lit("train")).otherwise(F.lit("test")))


def train_scaler(split_features: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """Per series: training mean and population standard deviation of each feature.

    ``scale`` is the deviation, or 1 where it is 0, so constant features are centred only.
    """
    train = split_features.filter(F.col("split") == "train")
    agg = train.groupBy(*key).agg(
        F.array(*[F.avg(f).cast("double") for f in FEATURES]).alias("mean"),
        F.array(*[F.stddev_pop(f).cast("double") for f in FEATURES]).alias("sd"))
    return agg.select(*key, "mean",
                      F.transform("sd", lambda s: F.when(s == 0, F.lit(1.0)).otherwise(s)).alias("scale"),
                      F.array(*[F.lit(f) for f in FEATURES]).alias("features"))


def standardize(split_features: DataFrame, scaler: DataFrame, key: list[str] = SERIES_KEY,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Z-score the ten features with the series' training scaler; ``target`` unchanged.

    Every feature row stays; a series without training rows has no scaler and gets NULLs.
    ``carry`` columns of the scaler are passed through.
    """
    joined = split_features.join(scaler, key, "left")
    cols = [((F.col(f) - F.col("mean")[i]) / F.col("scale")[i]).alias(f) for i, f in enumerate(FEATURES)]
    return joined.select(*key, "data_date", "split", *cols, "target", *carry)


def minmax_scale(cleaned: DataFrame, value: str = "value", key: list[str] = SERIES_KEY) -> DataFrame:
    """Scale each series to [0, 1] over its whole length; a constant series scales to 0."""
    whole = Window.partitionBy(*key)
    lo, hi = F.min(value).over(whole), F.max(value).over(whole)
    staged = cleaned.select(*key, "data_date", F.col(value).alias("value"),
                            lo.alias("min_value"), hi.alias("max_value"))
    scaled = F.when(F.col("max_value") == F.col("min_value"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("min_value")) / (F.col("max_value") - F.col("min_value")))
    return staged.select(*key, "data_date", "value", scaled.alias("scaled"), "min_value", "max_value")


def sliding_sequences(scaled_split: DataFrame, steps: int = SEQUENCE_STEPS,
                      key: list[str] = SERIES_KEY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Within each split, every row with ``steps`` earlier rows gives ``x`` (the previous
    ``steps`` scaled values, oldest first) and ``y`` (this row's scaled value).
    ``carry`` columns are passed through."""
    w = Window.partitionBy(*key, "split").orderBy("data_date")
    x = F.collect_list("scaled").over(w.rowsBetween(-steps, -1))
    rn = F.row_number().over(w)
    staged = scaled_split.select(*key, "split", "data_date", x.alias("x"), F.col("scaled").alias("y"),
                                 *carry, rn.alias("_rn"))
    return staged.filter((F.col("_rn") > steps) & (F.size("x") == steps) & F.col("y").isNotNull()).drop("_rn")


def split_summary(split: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """Per series: rows, train and test counts, first and last test date."""
    test = F.col("split") == "test"
    return split.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.min(F.when(test, F.col("data_date"))).alias("first_test_date"),
        F.max(F.when(test, F.col("data_date"))).alias("last_test_date"))


def regression_metrics(scored: DataFrame, key: list[str] = SERIES_KEY, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """Per series: rows scored, mean squared and mean absolute error of the predictions."""
    e = F.col(predicted) - F.col(actual)
    return scored.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"),
                                    F.avg(F.abs(e)).alias("mae"))


def forecastable(series: DataFrame, min_points: int = MIN_POINTS, key: list[str] = SERIES_KEY) -> DataFrame:
    """Per series: distinct dates and whether there are enough to forecast."""
    return (series.groupBy(*key).agg(F.count_distinct("data_date").alias("n_points"))
            .withColumn("eligible", F.col("n_points") >= min_points))


def future_dates(series: DataFrame, horizon: int = HORIZON, key: list[str] = SERIES_KEY) -> DataFrame:
    """The ``horizon`` calendar days after each series' last date."""
    last = series.groupBy(*key).agg(F.max("data_date").alias("_last"))
    steps = last.select(*key, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*key, F.col("step").cast("int").alias("step"),
                        F.date_add("_last", F.col("step")).alias("data_date"))


def served_history(series: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """The history a forecast request sees: one value per date, rounded to 2 dp, NULL as 0.
    Zeros are kept; nothing is interpolated."""
    return distinct_series(series).select(
        *key, "data_date", round2(F.coalesce(F.col("total_power"), F.lit(0.0))).alias("value"))


def latest_windows(served: DataFrame, steps: int = SEQUENCE_STEPS, key: list[str] = SERIES_KEY) -> DataFrame:
    """The last ``steps`` served values of each series with at least ``steps`` dates."""
    newest = Window.partitionBy(*key).orderBy(F.col("data_date").desc())
    recent = served.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= steps)
    grouped = recent.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.max("data_date").alias("last_date"),
        F.sort_array(F.collect_list(F.struct("data_date", "value"))).alias("_pts"))
    return grouped.filter(F.col("_n") == steps).select(
        *key, "last_date", F.transform("_pts", lambda p: p["value"]).alias("x"))
