"""Forecasting jobs for every industry load series at once.

Feature preparation is plain Spark (windows per series), over rows partitioned by
series once per pipeline.  Forest fitting, one-step predictions and the recursive
forecasts run per series inside ``applyInPandas``/``cogroup``: Spark hands each
series' rows (at most one per day) to one function call, so thousands of series fit
in parallel and nothing loops over series on the driver.  LSTM training walks each
sorted partition with ``mapInPandas`` and trains a few series side by side.  Trained
models are saved per series as table rows (forest arrays or LSTM weights, plus the
scaler and feature order) and the serving jobs load them from there; a series without
a saved model is refused.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridlens.functions.numbers import round2
from gridlens.functions.text import blank_to_null
from gridlens.ml import lstm
from gridlens.ml.forest import fit_forest, forest_from_row
from gridlens.operators import series as S
from gridlens.plans.meter_etl import trade_daily_repaired
from gridlens.schema import INDUSTRY_SERIES, SERIES_KEY, TREND_DOWN, TREND_UP
from gridlens.session import materialize, ship_package, source_version
from gridlens.sources.tables import read_table, write_table

KEY = SERIES_KEY
LSTM_UNITS = 50
LSTM_EPOCHS = 50
LSTM_BATCH = 16
# Series whose LSTMs one task trains side by side.
LSTM_SERIES_PER_CALL = 16
# Display names of the two forecasting models: random forest, LSTM.
MODEL_NAMES = {"rf": "随机森林", "lstm": "LSTM"}
# Most per-series partitions per core.
SERIES_TASKS_PER_CORE = 4


_series_counts: dict[tuple[str, int], int] = {}


def series_partitions(series: DataFrame) -> int:
    """How many partitions per-series work over ``series`` should use.

    One per series, up to ``SERIES_TASKS_PER_CORE`` per core (or the shuffle partition
    count if larger): several small tasks per core even out series that hash to the
    same partition, and no task is scheduled without a series to work on.  Counting the
    series is one small aggregation over the key columns, done once per input and
    application.
    """
    spark = series.sparkSession
    memo = (spark.sparkContext.applicationId, series.semanticHash())
    count = _series_counts.get(memo)
    if count is None:
        count = series.select(*KEY).distinct().count()
        _series_counts[memo] = count
    cap = max(SERIES_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
              int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(1, min(count, cap))


def by_series(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition rows by series into ``partitions`` partitions.

    Model fitting and recursive forecasts are CPU-bound per series while their input is
    small in bytes, so adaptive execution would coalesce it into very few tasks and fit
    the series one after another.  A repartition with an explicit count is never
    coalesced.  Applied once where a pipeline starts, it satisfies every later window
    and per-series grouping, so those add no exchange of their own; applied again on
    data already so partitioned, Spark drops it.  Both sides of a cogroup must use the
    same count, taken from :func:`series_partitions` of the pipeline's input.
    """
    ship_package(df.sparkSession)
    return df.repartition(partitions, *KEY)


def balanced_by_series(df: DataFrame, partitions: int) -> DataFrame:
    """Range-partition rows by series key for a CPU-bound step with one input.

    Range bounds are drawn from a sample of the rows, so each partition gets about the
    same number of rows (and, series being about equally long, of series), where
    hashing a few dozen keys leaves some partitions with several series and others
    empty.  A count-fixed repartition is not coalesced, and range partitioning still
    keeps every series in one partition.  Not for cogroups: both sides of a cogroup
    must share one hash partitioning.
    """
    ship_package(df.sparkSession)
    return df.repartitionByRange(partitions, *KEY)


def read_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(INDUSTRY_SERIES).parquet(f"{source_dir}/industry_series.parquet")


# ---------------------------------------------------------------- feature queries


def cleaned(series: DataFrame) -> DataFrame:
    """Distinct rows, partitioned by series once for every later window and model step."""
    return S.gap_fill(by_series(S.distinct_series(series), series_partitions(series)))


def split_features(series: DataFrame) -> DataFrame:
    return S.time_split(S.forest_features(cleaned(series)))


def standardized(series: DataFrame) -> DataFrame:
    feats = split_features(series)
    return S.standardize(feats, S.train_scaler(feats))


def scaled_split(series: DataFrame) -> DataFrame:
    return S.time_split(S.minmax_scale(cleaned(series)))


def series_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series cleaned for training: zeros as gaps, interpolated, edges filled."""
    return cleaned(read_series(spark, source_dir)).select(*KEY, "data_date", "total_power", "value")


def forest_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, lag and rolling features per series and day."""
    return S.forest_features(cleaned(read_series(spark, source_dir)))


def series_time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier 80% of each series' dates as training rows, the rest as test rows."""
    return S.time_split(S.distinct_series(read_series(spark, source_dir))).select(*KEY, "data_date", "split")


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest features z-scored with each series' training statistics."""
    return standardized(read_series(spark, source_dir))


def series_minmax_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned series scaled to [0, 1] over its whole length."""
    return S.minmax_scale(cleaned(read_series(spark, source_dir)))


def lstm_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-value windows with the next value as label, within each split."""
    return S.sliding_sequences(scaled_split(read_series(spark, source_dir)))


def series_split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of each series and the extent of its test part."""
    return S.split_summary(S.time_split(S.distinct_series(read_series(spark, source_dir))))


def forecastable_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series with enough history (30 dates) to be forecast."""
    return S.forecastable(read_series(spark, source_dir))


def future_date_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30 calendar days after each series' last date."""
    return S.future_dates(S.distinct_series(read_series(spark, source_dir)))


def latest_sequence_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last 30 served values of each series with at least 30 dates."""
    return S.latest_windows(S.served_history(read_series(spark, source_dir)))


# ---------------------------------------------------------------- forest models

FOREST_MODEL_SCHEMA = (
    "area_code string, level1 string, n_train bigint, n_test bigint, mse double, mae double, "
    "node_feature array<int>, node_threshold array<double>, node_left array<int>, "
    "node_right array<int>, node_value array<double>, tree_roots array<int>, importances array<double>")
# A fitted forest with its training scaler.
FITTED_FOREST_SCHEMA = FOREST_MODEL_SCHEMA + ", mean array<double>, scale array<double>"


def _train_forest(key, pdf):
    pdf = pdf.sort_values("data_date")
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    if train.empty or test.empty:
        return pd.DataFrame(columns=FITTED_FOREST_COLUMNS)
    forest = fit_forest(train[S.FEATURES].to_numpy(), train["target"].to_numpy())
    err = forest.predict(test[S.FEATURES].to_numpy()) - test["target"].to_numpy()
    return pd.DataFrame([{
        "area_code": key[0], "level1": key[1], "n_train": len(train), "n_test": len(test),
        "mse": float(np.mean(err * err)), "mae": float(np.mean(np.abs(err))),
        "node_feature": forest.feature, "node_threshold": forest.threshold, "node_left": forest.left,
        "node_right": forest.right, "node_value": forest.value, "tree_roots": forest.roots,
        "importances": forest.importances, "mean": pdf["mean"].iloc[0], "scale": pdf["scale"].iloc[0]}])


FITTED_FOREST_COLUMNS = [c.split()[0] for c in FITTED_FOREST_SCHEMA.split(", ")]


def fitted_forests(series: DataFrame) -> DataFrame:
    """One forest per series, fitted on its standardised training rows.

    Each row holds the forest, the training scaler (``mean``, ``scale``) and the
    feature order, with the hold-out counts and errors.  The scaler goes through the fit
    with the rows: a forest is many times larger than its series, so joining the scaler
    afterwards could shuffle every forest.
    """
    feats = split_features(series)
    # A series without training rows has no scaler and gets no forest.
    std = S.standardize(feats, S.train_scaler(feats), carry=("mean", "scale")).filter(F.col("mean").isNotNull())
    models = balanced_by_series(std, series_partitions(series)).groupBy(*KEY).applyInPandas(
        _train_forest, FITTED_FOREST_SCHEMA)
    return models.withColumn("features", F.array(*[F.lit(f) for f in S.FEATURES]))


def train_forests(series: DataFrame, out: str) -> None:
    """Fit one forest per series and save the models."""
    write_table(fitted_forests(series), out)


def forest_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved forest models of ``source_dir``'s series, trained once and kept for later applications."""
    series = read_series(spark, source_dir)
    path = materialize(spark, f"forest_models/{source_version(spark, source_dir, 'industry_series')}", lambda p: train_forests(series, p),
                       keep=True)
    return read_table(spark, path)


def forest_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: training and test rows and the forest's hold-out errors."""
    return forest_models(spark, source_dir).select(*KEY, "n_train", "n_test", "mse", "mae")


def forest_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten features of each forest ranked by importance (ties in feature order)."""
    models = forest_models(spark, source_dir)
    long = models.select(*KEY, F.posexplode("importances").alias("pos", "importance"))
    long = long.withColumn("feature", F.element_at(F.array(*[F.lit(f) for f in S.FEATURES]), F.col("pos") + 1))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.col("importance").desc(), F.col("pos")))
    return long.select(*KEY, "feature", "importance", rank.cast("int").alias("rank"))


def _missing_model(key) -> RuntimeError:
    return RuntimeError(f"no saved model for series {tuple(key)}")


def _forest_one_step(key, rows, model):
    if rows.empty:
        return pd.DataFrame(columns=["area_code", "level1", "data_date", "actual", "predicted"])
    if model.empty:
        raise _missing_model(key)
    forest = forest_from_row(model.iloc[0])
    rows = rows.sort_values("data_date")
    pred = forest.predict(rows[S.FEATURES].to_numpy())
    return pd.DataFrame({"area_code": key[0], "level1": key[1], "data_date": rows["data_date"].to_numpy(),
                         "actual": rows["target"].to_numpy(), "predicted": pred})


def forest_one_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-day-ahead forest predictions for each test day from actual past values."""
    series = read_series(spark, source_dir)
    n = series_partitions(series)
    test = standardized(series).filter((F.col("split") == "test") & F.col(S.FEATURES[0]).isNotNull())
    models = forest_models(spark, source_dir)
    return (by_series(test, n).groupBy(*KEY).cogroup(by_series(models, n).groupBy(*KEY))
            .applyInPandas(_forest_one_step,
                           "area_code string, level1 string, data_date date, actual double, predicted double"))


def _feature_rows(dates: list[dt.date], values: list[float], upto: int) -> list[float]:
    """The ten features of position ``upto`` from the values before it."""
    d = dates[upto]
    prev = values[upto - 7:upto]
    return [d.weekday(), 1 if d.weekday() >= 5 else 0, d.month, d.day,
            values[upto - 1], values[upto - 2], values[upto - 3], values[upto - 7],
            float(np.mean(prev)), float(np.std(prev, ddof=1))]


SERVICE_SCHEMA = "area_code string, level1 string, data_date date, kind string, step int, value double"


def _serve_forest(horizon: int):
    def run(key, hist, model):
        if hist.empty:
            return pd.DataFrame(columns=SERVICE_SCHEMA_COLUMNS)
        if model.empty:
            raise _missing_model(key)
        m = model.iloc[0]
        forest = forest_from_row(m)
        mean, scale = np.asarray(m["mean"], dtype="float64"), np.asarray(m["scale"], dtype="float64")
        hist = hist.sort_values("data_date")
        dates = list(hist["data_date"])
        values = [float(v) for v in hist["value"]]
        rows = [(d, "actual", None, v) for d, v in zip(dates, values)]
        if len(values) > 7:
            x = np.array([_feature_rows(dates, values, i) for i in range(7, len(values))], dtype="float64")
            fitted = forest.predict((x - mean) / scale)
            rows += [(dates[i], "fitted", None, float(p)) for i, p in zip(range(7, len(values)), fitted)]
        last = dates[-1]
        for step in range(1, horizon + 1):
            dates.append(last + dt.timedelta(days=step))
            x = np.array([_feature_rows(dates, values, len(values))], dtype="float64")
            p = float(forest.predict((x - mean) / scale)[0])
            values.append(p)
            rows.append((dates[-1], "forecast", step, p))
        out = pd.DataFrame(rows, columns=["data_date", "kind", "step", "value"])
        out.insert(0, "level1", key[1])
        out.insert(0, "area_code", key[0])
        return out
    return run


SERVICE_SCHEMA_COLUMNS = [c.split()[0] for c in SERVICE_SCHEMA.split(", ")]


def _eligible_history(series: DataFrame, partitions: int) -> DataFrame:
    served = by_series(S.served_history(series), partitions)
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return served.withColumn("_n", n).filter(F.col("_n") >= S.MIN_POINTS).drop("_n")


def _trainable(series: DataFrame, kind: str) -> DataFrame:
    """Keys of the series with enough rows to fit a model of this kind."""
    rows = split_features(series) if kind == "rf" else S.sliding_sequences(scaled_split(series))
    return (rows.groupBy(*KEY).agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                   F.count_if(F.col("split") == "test").alias("n_test"))
            .filter("n_train > 0 and n_test > 0").select(*KEY))


def _forecasts(history: DataFrame, models: DataFrame, kind: str, partitions: int, horizon: int) -> DataFrame:
    """Served history, fitted history and forecast of every series in ``history``; each needs a saved model."""
    fn = _serve_forest(horizon) if kind == "rf" else _serve_lstm(horizon)
    return (by_series(history, partitions).groupBy(*KEY).cogroup(by_series(models, partitions).groupBy(*KEY))
            .applyInPandas(fn, SERVICE_SCHEMA))


def _serve(spark: SparkSession, source_dir: str, kind: str, horizon: int = S.HORIZON) -> DataFrame:
    """Run the forecast service of one model kind over every eligible series (built once).

    A series too short to fit a model gets its history only; one that can be fitted but has
    no saved model is an error.
    """
    def build(path: str) -> None:
        series = read_series(spark, source_dir)
        n = series_partitions(series)
        hist = _eligible_history(series, n)
        models = forest_models(spark, source_dir) if kind == "rf" else lstm_models(spark, source_dir)
        served = models.select(*KEY).union(_trainable(series, kind)).distinct()
        known = hist.join(served, KEY, "left_semi")
        history = hist.join(served, KEY, "left_anti").select(
            *KEY, "data_date", F.lit("actual").alias("kind"), F.lit(None).cast("int").alias("step"),
            F.col("value").cast("double").alias("value"))
        write_table(_forecasts(known, models, kind, n, horizon).unionByName(history), path)
    return read_table(spark, materialize(spark, f"{kind}_service/{source_version(spark, source_dir, 'industry_series')}", build))


def industry_forecast_rf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest forecast service: served history, fitted history and 30 future days."""
    out = _serve(spark, source_dir, "rf")
    return out.select(*KEY, "data_date", "kind", round2("value").alias("value"))


def forest_recursive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day recursive forest forecast of each series."""
    out = _serve(spark, source_dir, "rf").filter(F.col("kind") == "forecast")
    return out.select(*KEY, "step", "data_date", round2("value").alias("predicted"))


# ---------------------------------------------------------------- LSTM models

LSTM_MODEL_SCHEMA = ("area_code string, level1 string, n_train_seq bigint, n_test_seq bigint, "
                     "mse double, mae double, min_value double, max_value double, weights array<double>")
LSTM_MODEL_COLUMNS = [c.split()[0] for c in LSTM_MODEL_SCHEMA.split(", ")]


def _seed_of(key) -> int:
    """A random seed from a hash of the whole series key."""
    return int.from_bytes(hashlib.sha256("|".join(map(str, key)).encode("utf-8")).digest()[:4], "little") % (2 ** 31)


def _fit_lstm_chunk(chunk: list, units: int, epochs: int, batch: int) -> pd.DataFrame:
    """Train the models of a few series side by side; one output row per trained series."""
    jobs = []
    for key, pdf in chunk:
        pdf = pdf.sort_values("data_date")
        train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        if not train.empty and not test.empty:
            jobs.append((key, pdf, train, test))
    if not jobs:
        return pd.DataFrame(columns=LSTM_MODEL_COLUMNS)
    fitted = lstm.fit_many([np.stack(j[2]["x"].to_numpy()) for j in jobs],
                           [j[2]["y"].to_numpy() for j in jobs], [_seed_of(j[0]) for j in jobs],
                           units=units, epochs=epochs, batch=batch)
    rows = []
    for (key, pdf, train, test), params in zip(jobs, fitted):
        lo, hi = float(pdf["min_value"].iloc[0]), float(pdf["max_value"].iloc[0])
        pred = lstm.predict(params, np.stack(test["x"].to_numpy())) * (hi - lo) + lo
        err = pred - (test["y"].to_numpy() * (hi - lo) + lo)
        rows.append({"area_code": key[0], "level1": key[1], "n_train_seq": len(train),
                     "n_test_seq": len(test), "mse": float(np.mean(err * err)),
                     "mae": float(np.mean(np.abs(err))), "min_value": lo, "max_value": hi,
                     "weights": lstm.flatten(params)})
    return pd.DataFrame(rows, columns=LSTM_MODEL_COLUMNS)


def _train_lstm_partition(units: int, epochs: int, batch: int, per_call: int):
    """Walk a partition sorted by series and train its series ``per_call`` at a time.

    Rows arrive in Arrow batches that may cut a series in two, so the rows of the
    series being read are held until its key changes.  At most ``per_call`` complete
    series plus one batch are held at once, whatever the partition's size.
    """
    def run(batches):
        chunk, key, pieces = [], None, []
        for pdf in batches:
            if pdf.empty:
                continue
            a, b = pdf["area_code"].to_numpy(), pdf["level1"].to_numpy()
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(pdf)]):
                k = (a[lo], b[lo])
                if k != key and pieces:
                    chunk.append((key, pd.concat(pieces, ignore_index=True)))
                    pieces = []
                    if len(chunk) == per_call:
                        yield _fit_lstm_chunk(chunk, units, epochs, batch)
                        chunk = []
                key = k
                pieces.append(pdf.iloc[lo:hi])
        if pieces:
            chunk.append((key, pd.concat(pieces, ignore_index=True)))
        if chunk:
            yield _fit_lstm_chunk(chunk, units, epochs, batch)
    return run


def train_lstms(series: DataFrame, out: str, units: int = LSTM_UNITS, epochs: int = LSTM_EPOCHS,
                batch: int = LSTM_BATCH, per_call: int = LSTM_SERIES_PER_CALL) -> None:
    """Fit one LSTM per series on its training windows; save weights and min-max scaler.

    Rows are partitioned by series and sorted by series and date within partitions;
    each task then trains its series a few at a time (see :func:`lstm.fit_many`), which
    gives every series the same model as training it alone, at a fraction of the cost.
    """
    seqs = S.sliding_sequences(scaled_split(series), carry=("min_value", "max_value"))
    rows = balanced_by_series(seqs, series_partitions(series)).sortWithinPartitions(*KEY, "data_date")
    models = rows.mapInPandas(_train_lstm_partition(units, epochs, batch, per_call), LSTM_MODEL_SCHEMA)
    write_table(models, out)


def lstm_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved LSTM weights of ``source_dir``'s series, trained once and kept for later applications."""
    series = read_series(spark, source_dir)
    path = materialize(spark, f"lstm_models/{source_version(spark, source_dir, 'industry_series')}", lambda p: train_lstms(series, p),
                       keep=True)
    return read_table(spark, path)


def lstm_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: training and test windows and the LSTM's hold-out errors."""
    return lstm_models(spark, source_dir).select(*KEY, "n_train_seq", "n_test_seq", "mse", "mae")


def _lstm_one_step(key, rows, model):
    if rows.empty:
        return pd.DataFrame(columns=["area_code", "level1", "data_date", "actual", "predicted"])
    if model.empty:
        raise _missing_model(key)
    m = model.iloc[0]
    params = lstm.unflatten(m["weights"], LSTM_UNITS)
    lo, hi = float(m["min_value"]), float(m["max_value"])
    rows = rows.sort_values("data_date")
    pred = lstm.predict(params, np.stack(rows["x"].to_numpy())) * (hi - lo) + lo
    return pd.DataFrame({"area_code": key[0], "level1": key[1], "data_date": rows["data_date"].to_numpy(),
                         "actual": rows["y"].to_numpy() * (hi - lo) + lo, "predicted": pred})


def lstm_one_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-day-ahead LSTM predictions for each test window."""
    series = read_series(spark, source_dir)
    n = series_partitions(series)
    seqs = S.sliding_sequences(scaled_split(series)).filter(F.col("split") == "test")
    models = lstm_models(spark, source_dir)
    known = seqs.join(_trainable(series, "lstm"), KEY, "left_semi")
    return (by_series(known, n).groupBy(*KEY).cogroup(by_series(models, n).groupBy(*KEY))
            .applyInPandas(_lstm_one_step,
                           "area_code string, level1 string, data_date date, actual double, predicted double"))


def _scale(values: np.ndarray, lo: float, hi: float) -> np.ndarray:
    return np.zeros_like(values) if hi == lo else (values - lo) / (hi - lo)


def _serve_lstm(horizon: int, steps: int = S.SEQUENCE_STEPS):
    def run(key, hist, model):
        if hist.empty:
            return pd.DataFrame(columns=SERVICE_SCHEMA_COLUMNS)
        if model.empty:
            raise _missing_model(key)
        m = model.iloc[0]
        params = lstm.unflatten(m["weights"], LSTM_UNITS)
        lo, hi = float(m["min_value"]), float(m["max_value"])
        hist = hist.sort_values("data_date")
        dates = list(hist["data_date"])
        values = hist["value"].to_numpy(dtype="float64")
        scaled = _scale(values, lo, hi)
        rows = [(d, "actual", None, float(v)) for d, v in zip(dates, values)]
        if len(values) > steps:
            windows = np.stack([scaled[i - steps:i] for i in range(steps, len(values))])
            fitted = lstm.predict(params, windows) * (hi - lo) + lo
            rows += [(dates[i], "fitted", None, float(p)) for i, p in zip(range(steps, len(values)), fitted)]
        future = lstm.recursive(params, scaled[-steps:], horizon) * (hi - lo) + lo
        rows += [(dates[-1] + dt.timedelta(days=s), "forecast", s, float(p))
                 for s, p in zip(range(1, horizon + 1), future)]
        out = pd.DataFrame(rows, columns=["data_date", "kind", "step", "value"])
        out.insert(0, "level1", key[1])
        out.insert(0, "area_code", key[0])
        return out
    return run


def industry_forecast_lstm(spark: SparkSession, source_dir: str) -> DataFrame:
    """LSTM forecast service: served history, fitted history and 30 future days."""
    out = _serve(spark, source_dir, "lstm")
    return out.select(*KEY, "data_date", "kind", round2("value").alias("value"))


def lstm_recursive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day recursive LSTM forecast of each series with a trained model."""
    out = _serve(spark, source_dir, "lstm").filter(F.col("kind") == "forecast")
    return out.select(*KEY, "step", "data_date", round2("value").alias("predicted"))


# ---------------------------------------------------------------- saved forecasters


def save_forecasters(series: DataFrame, out: str) -> None:
    """Train both forecasters of every series and write them below ``out``.

    ``rf`` and ``lstm`` hold the models with their scalers; ``trained`` lists the series
    that must have one, so that a model lost later is noticed.
    """
    train_forests(series, f"{out}/rf")
    train_lstms(series, f"{out}/lstm")
    kinds = [_trainable(series, kind).withColumn("model_type", F.lit(kind)) for kind in MODEL_NAMES]
    write_table(kinds[0].unionByName(kinds[1]), f"{out}/trained")


def forecast_with_saved(series: DataFrame, run: str, horizon: int = S.HORIZON) -> DataFrame:
    """Forecast each series with the models saved in ``run``; nothing is trained.

    ``series`` is the history to continue.  Series with fewer than 30 dates, and those the
    run has no model for, give no rows; a series that was trained and whose model is missing
    is an error.  Returns the series key, ``model_type, step, data_date, value``.
    """
    spark = series.sparkSession
    n = series_partitions(series)
    history, trained = _eligible_history(series, n), read_table(spark, f"{run}/trained")
    out = None
    for kind in MODEL_NAMES:
        known = history.join(trained.filter(F.col("model_type") == kind), KEY, "left_semi")
        rows = (_forecasts(known, read_table(spark, f"{run}/{kind}"), kind, n, horizon).filter(F.col("kind") == "forecast")
                .select(*KEY, F.lit(kind).alias("model_type"), "step", "data_date", "value"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Last day that the backtested forecasters know.
BACKTEST_END = dt.date(2021, 3, 31)


def saved_forecaster_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day forecasts of forecasters saved at the end of March, beside what then happened.

    The first run trains on the rows up to ``BACKTEST_END`` and saves the models under a name
    of their own; every later run, also in another application, only loads them.
    """
    series = read_series(spark, source_dir)
    past = series.filter(F.col("data_date") <= F.lit(BACKTEST_END))
    run = materialize(spark, f"forecasters/{BACKTEST_END}/{source_version(spark, source_dir, 'industry_series')}",
                      lambda path: save_forecasters(past, path), keep=True)
    actual = S.served_history(series).withColumnRenamed("value", "actual")
    return (forecast_with_saved(past, run).join(actual, [*KEY, "data_date"], "left")
            .select(*KEY, "model_type", "step", "data_date", round2("value").alias("predicted"), "actual"))


# ---------------------------------------------------------------- sub-industries


def sub_industry_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day forest forecast of every sub-industry's repaired daily usage, from raw meter readings.

    Pairs of industry and sub-industry without a sub-industry code, and those that never used
    anything, are left out.  The forests are saved with their scalers.
    """
    totals = (trade_daily_repaired(spark, source_dir).filter(blank_to_null("trade_code").isNotNull())
              .withColumn("used", F.max("total_power").over(Window.partitionBy("level1", "trade_code"))).filter("used > 0"))
    # The industry may be NULL, which would match nothing as part of a series key.
    series = totals.select(F.coalesce(F.concat(F.lit("="), "level1"), F.lit("")).alias("area_code"),
                           F.col("trade_code").alias("level1"), "data_date", "total_power")
    run = materialize(spark, f"sub_industry_forests/{source_version(spark, source_dir, 'meter_readings_wide')}",
                      lambda path: train_forests(series, path), keep=True)
    n = series_partitions(series)
    out = _forecasts(_eligible_history(series, n), read_table(spark, run), "rf", n, S.HORIZON)
    return out.filter(F.col("kind") == "forecast").select(
        F.when(F.col("area_code") != "", F.substring("area_code", 2, 1 << 30)).alias("level1"),
        F.col("level1").alias("trade_code"), "step", "data_date", round2("value").alias("predicted"))


# ---------------------------------------------------------------- trend and comparison


def trend_of(forecast: DataFrame, model_type: str, horizon: int = S.HORIZON) -> DataFrame:
    """Growth from the first to the last forecast day, its direction and summary sentence.

    ``growth_rate`` = (last - first) / first * 100, or 0 when first is 0; a flat
    forecast counts as falling.
    """
    g = forecast.groupBy(*KEY).agg(F.min_by("value", "step").alias("first"),
                                   F.max_by("value", "step").alias("last"))
    rate = F.when(F.col("first") == 0, F.lit(0.0)).otherwise(
        (F.col("last") - F.col("first")) / F.col("first") * 100.0)
    g = g.withColumn("growth_rate", rate)
    trend = F.when(F.col("growth_rate") > 0, F.lit(TREND_UP)).otherwise(F.lit(TREND_DOWN))
    desc = F.concat(F.lit(f"[{MODEL_NAMES[model_type]}] 预计未来 {horizon} 天该行业用电量呈"), trend,
                    F.lit("趋势，收尾变动幅率为 "), F.format_string("%.2f", F.col("growth_rate")), F.lit("%。"))
    return g.select(*KEY, F.lit(model_type).alias("model_type"), "growth_rate", trend.alias("trend"),
                    desc.alias("trend_desc"))


def forecast_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend of each series' 30-day forecast, for the forest and the LSTM."""
    rf = _serve(spark, source_dir, "rf").filter(F.col("kind") == "forecast") \
        .withColumn("value", round2("value"))
    nn = _serve(spark, source_dir, "lstm").filter(F.col("kind") == "forecast")
    return trend_of(rf, "rf").unionByName(trend_of(nn, "lstm"))


def actual_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and forest-predicted values of each series on one date axis."""
    out = industry_forecast_rf(spark, source_dir)
    return out.groupBy(*KEY, "data_date").agg(
        F.max(F.when(F.col("kind") == "actual", F.col("value"))).alias("actual"),
        F.max(F.when(F.col("kind") != "actual", F.col("value"))).alias("predicted"))


def forecast_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out errors of both forecasters per series side by side, and the better one.

    A series trained by only one model still appears, with NULL errors for the other;
    ``better_model`` is the one with the lower mean squared error (the forest on a tie),
    NULL when a series has only one model.
    """
    rf = forest_models(spark, source_dir).select(*KEY, F.col("mse").alias("rf_mse"), F.col("mae").alias("rf_mae"))
    nn = lstm_models(spark, source_dir).select(*KEY, F.col("mse").alias("lstm_mse"),
                                               F.col("mae").alias("lstm_mae"))
    both = rf.join(nn, KEY, "full")
    better = (F.when(F.col("rf_mse").isNull() | F.col("lstm_mse").isNull(), F.lit(None).cast("string"))
              .when(F.col("lstm_mse") < F.col("rf_mse"), F.lit("lstm")).otherwise(F.lit("rf")))
    return both.select(*KEY, "rf_mse", "rf_mae", "lstm_mse", "lstm_mae", better.alias("better_model"))
