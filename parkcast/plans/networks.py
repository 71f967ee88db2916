"""Network jobs: scoring with stored weights, weight checks, exact optimiser steps, training.

Architectures come from ``net_layers`` and starting weights from
``net_weights``; both are small metadata tables (one row per layer), so a
network or weight set is read into the driver as Params, never the data.
The calendar network (9 inputs) takes ``carpark_id`` and the eight UTC
calendar parts; the two-input networks take ``[processing_time,
carpark_id]``. Scoring runs the forward pass on Arrow batches of the input
columns; gradients and training run the NumPy kernel inside ``mapInArrow``
tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.functions.network import with_prediction, with_predictions
from parkcast.functions.quality import is_clean
from parkcast.functions.split import is_test, split_digest
from parkcast.nn import kernel, training
from parkcast.nn.estimator import MLPRegressionModel, MLPRegressor
from parkcast.nn.network import (
    NetSpec,
    NetworkCatalog,
    Weights,
    load_catalog,
    parameter_frame,
    parameter_records,
)
from parkcast.operators.partitions import partitions_for
from parkcast.operators.row_index import with_row_index
from parkcast.plans.features import (
    CALENDAR_FEATURES,
    calendar_feature_export,
    calendar_inputs,
    clean_export,
    read_feature_export,
)
from parkcast.plans.readings import (
    CLEAN_CTE,
    SPLIT_EXPR,
    clean_readings,
    distinct_readings,
    distinct_requests,
    duckdb_calendar,
    profile_predictions,
)
from parkcast.session import scratch_path
from parkcast.sources import tables
from parkcast.stages import CalendarFeatures

log = logging.getLogger(__name__)

# Inputs of the two-input networks, in order.
RAW_FEATURES = ("processing_time", "carpark_id")

# Every column any network reads, in one frame, so several networks share one scan.
ALL_FEATURES = CALENDAR_FEATURES + ("processing_time",)

# The start weight sets that fit their networks in the shipped tables.
TWO_INPUT_SETS = ("b_start", "c_start", "d_start", "e_start")


def network_inputs(spec: NetSpec) -> tuple[str, ...]:
    """Input columns of a network, chosen by its input width."""
    if spec.inputs == len(CALENDAR_FEATURES):
        return CALENDAR_FEATURES
    if spec.inputs == len(RAW_FEATURES):
        return RAW_FEATURES
    raise ValueError(f"no input columns defined for a network of {spec.inputs} inputs")


def model_rows(readings: DataFrame) -> DataFrame:
    """Readings with every network input as a column."""
    return calendar_inputs(readings)


# ---------------------------------------------------------------------------
# Architectures and weight sets
# ---------------------------------------------------------------------------


def network_parameter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers, inputs, outputs and trainable parameters of every architecture."""
    layers = tables.net_layers(spark, tables_dir).dropDuplicates(["net", "layer"])
    return layers.groupBy("net").agg(
        F.count(F.lit(1)).cast("int").alias("layers"),
        F.min_by("fan_in", "layer").cast("int").alias("inputs"),
        F.max_by("fan_out", "layer").cast("int").alias("outputs"),
        F.sum(F.col("fan_in") * F.col("fan_out") + F.col("fan_out")).cast("long").alias("parameters"),
    )


NETWORK_PARAMETER_COUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM net_layers)
SELECT net, count(*)::INT AS layers, arg_min(fan_in, layer)::INT AS inputs, arg_max(fan_out, layer)::INT AS outputs,
       sum(fan_in * fan_out + fan_out)::BIGINT AS parameters
FROM l GROUP BY net
"""


def start_weight_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every weight set against its network: first failing check, or valid."""
    weights = tables.net_weights(spark, tables_dir).dropDuplicates(["weight_set", "layer"])
    layers = tables.net_layers(spark, tables_dir).dropDuplicates(["net", "layer"])
    nets = layers.groupBy("net").agg(F.count(F.lit(1)).alias("net_layers"))
    per_layer = weights.alias("w").join(
        layers.select("net", "layer", "fan_in", "fan_out", F.col("activation").alias("net_activation")),
        ["net", "layer"],
        "left",
    )
    shape_ok = (
        F.col("fan_in").isNotNull()
        & (F.size("weights") == F.col("fan_in"))
        & F.forall("weights", lambda row: F.size(row) == F.col("fan_out"))
        & (F.size("bias") == F.col("fan_out"))
    )

    def finite(v):
        return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))

    finite_ok = F.forall(F.flatten("weights"), finite) & F.forall("bias", finite)
    per_set = per_layer.groupBy("weight_set").agg(
        F.first("net").alias("net"),
        F.count_distinct("layer").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.min("layer").alias("lo"),
        F.max("layer").alias("hi"),
        F.bool_and(F.coalesce(shape_ok, F.lit(False))).alias("shape_ok"),
        F.bool_and(F.col("activation") == F.col("net_activation")).alias("act_ok"),
        F.bool_and(F.coalesce(finite_ok, F.lit(False))).alias("finite_ok"),
    ).join(nets, "net", "left")
    reason = (
        F.when(F.col("net_layers").isNull(), F.lit("unknown_net"))
        .when(
            ~((F.col("n") == F.col("net_layers")) & (F.col("lo") == 1) & (F.col("hi") == F.col("net_layers"))),
            F.lit("layer_count"),
        )
        .when(~F.col("shape_ok"), F.lit("shape"))
        .when(~F.coalesce(F.col("act_ok"), F.lit(False)), F.lit("activation"))
        .when(~F.col("finite_ok"), F.lit("not_finite"))
    )
    return per_set.select("weight_set", "net", reason.isNull().alias("valid"), reason.alias("reason"))


START_WEIGHT_VALIDATION_SQL = """
WITH w AS (SELECT DISTINCT ON (weight_set, layer) * FROM net_weights),
l AS (SELECT DISTINCT ON (net, layer) * FROM net_layers),
n AS (SELECT net, count(*) AS net_layers FROM l GROUP BY net),
pl AS (
  SELECT w.weight_set, w.net, w.layer,
         coalesce(l.fan_in IS NOT NULL AND len(w.weights) = l.fan_in
                  AND list_bool_and(list_transform(w.weights, lambda r: len(r) = l.fan_out))
                  AND len(w.bias) = l.fan_out, false) AS shape_ok,
         w.activation = l.activation AS act_ok,
         list_bool_and(list_transform(flatten(w.weights), lambda v: isfinite(v)))
           AND list_bool_and(list_transform(w.bias, lambda v: isfinite(v))) AS finite_ok
  FROM w LEFT JOIN l ON w.net = l.net AND w.layer = l.layer),
ps AS (
  SELECT weight_set, any_value(net) AS net, count(DISTINCT layer) AS cnt, min(layer) AS lo, max(layer) AS hi,
         bool_and(shape_ok) AS shape_ok, bool_and(act_ok) AS act_ok, bool_and(finite_ok) AS finite_ok
  FROM pl GROUP BY weight_set),
r AS (
  SELECT ps.weight_set, ps.net, CASE
    WHEN n.net_layers IS NULL THEN 'unknown_net'
    WHEN NOT (cnt = n.net_layers AND lo = 1 AND hi = n.net_layers) THEN 'layer_count'
    WHEN NOT shape_ok THEN 'shape'
    WHEN NOT coalesce(act_ok, false) THEN 'activation'
    WHEN NOT finite_ok THEN 'not_finite' END AS reason
  FROM ps LEFT JOIN n ON ps.net = n.net)
SELECT weight_set, net, reason IS NULL AS valid, reason FROM r
"""


def catalog(spark: SparkSession, tables_dir: str) -> NetworkCatalog:
    """Every architecture and weight set, read once from the two metadata tables."""
    return load_catalog(tables.net_layers(spark, tables_dir), tables.net_weights(spark, tables_dir))


def valid_weight_sets(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the weight sets that fit their networks, by the same checks as the validation report."""
    return catalog(spark, tables_dir).valid_sets()


def start_weights(spark: SparkSession, tables_dir: str, weight_set: str) -> tuple[NetSpec, Weights]:
    """A validated weight set and its architecture; an invalid set raises ``InvalidWeightsError``."""
    return catalog(spark, tables_dir).weights(weight_set)


def duckdb_network_sql(weight_set: str, layers: int, source: str, keys: str, inputs: Sequence[str]) -> str:
    """DuckDB statement scoring ``source`` with a weight set read from ``net_weights``.

    The forward pass follows the stored layers (``activation(x W + b)``,
    ``W[input][output]``); the result has ``keys`` and ``prediction``, null
    when any input is null.
    """
    x = "[" + ", ".join(f"({c})::DOUBLE" for c in inputs) + "]"
    nulls = " OR ".join(f"({c}) IS NULL" for c in inputs)
    parts = [
        f"src AS ({source})",
        "w AS (SELECT DISTINCT ON (layer) layer, weights AS W, bias AS b, activation AS act "
        f"FROM net_weights WHERE weight_set = '{weight_set}')",
        f"h0 AS (SELECT {keys}, ({nulls}) AS has_null, {x} AS h FROM src)",
    ]
    z = "list_sum(list_transform(range(1, len(h) + 1), lambda i: h[i] * w.W[i][j])) + w.b[j]"
    for k in range(1, layers + 1):
        parts.append(
            f"h{k} AS (SELECT {keys}, has_null, list_transform(range(1, len(w.b) + 1), lambda j: "
            f"CASE WHEN w.act = 'relu' THEN greatest({z}, 0.0) ELSE {z} END) AS h "
            f"FROM h{k - 1} JOIN w ON w.layer = {k})"
        )
    return (
        "WITH "
        + ",\n".join(parts)
        + f"\nSELECT {keys}, CASE WHEN has_null THEN NULL ELSE h[1] END AS prediction FROM h{layers}"
    )


def _calendar_source(table: str, key: str, extra: str = "") -> str:
    return f"SELECT DISTINCT ON ({key}) {key}, carpark_id, processing_time{extra}, {duckdb_calendar('processing_time')} FROM {table}"


# ---------------------------------------------------------------------------
# Scoring with stored weights
# ---------------------------------------------------------------------------


def save_and_load(spark: SparkSession, model: MLPRegressionModel, path: str) -> MLPRegressionModel:
    """Write the model to its own path, replacing what was there, and load it back from the path alone."""
    model.write().overwrite().save(path)
    return MLPRegressionModel.load(path)


def calendar_pipeline(weights: Weights) -> PipelineModel:
    """A pipeline model that derives the calendar inputs from ``processing_time`` and applies the network."""
    return PipelineModel(
        stages=[CalendarFeatures(inputCol="processing_time"), MLPRegressionModel.from_weights(weights, list(CALENDAR_FEATURES))]
    )


def saved_model_batch_scoring(
    spark: SparkSession,
    tables_dir: str,
    weight_set: str = "a_start",
    model_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Save weight set ``a_start`` as a model, load it by path and score every reading.

    The saved model is a pipeline of the calendar feature stage and the
    network, so the feature derivation and the input order travel with it
    and the loaded model scores raw readings. Predictions are written with
    their reading id.
    """
    _, weights = start_weights(spark, tables_dir, weight_set)
    path = model_path or scratch_path(spark, f"model-{weight_set}")
    calendar_pipeline(weights).write().overwrite().save(path)
    model = PipelineModel.load(path)
    rows = distinct_readings(spark, tables_dir).select("reading_id", "carpark_id", "processing_time")
    out = output_path or scratch_path(spark, "reading-predictions")
    model.transform(rows).select("reading_id", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SAVED_MODEL_BATCH_SCORING_SQL = duckdb_network_sql(
    "a_start", 5, _calendar_source("observations", "reading_id"), "reading_id", CALENDAR_FEATURES
)


def raw_request_scoring(
    spark: SparkSession, tables_dir: str, weight_set: str = "b_start", model_path: str | None = None
) -> DataFrame:
    """Score every request with a saved two-input network, keeping the request key and car park."""
    _, weights = start_weights(spark, tables_dir, weight_set)
    path = model_path or scratch_path(spark, f"model-{weight_set}")
    model = save_and_load(spark, MLPRegressionModel.from_weights(weights, list(RAW_FEATURES)), path)
    requests = distinct_requests(spark, tables_dir).select("request_id", "carpark_id", "processing_time")
    return model.transform(requests).select("request_id", "carpark_id", "prediction")


RAW_REQUEST_SCORING_SQL = duckdb_network_sql(
    "b_start",
    5,
    "SELECT DISTINCT ON (request_id) request_id, carpark_id, processing_time FROM scoring_requests",
    "request_id, carpark_id",
    RAW_FEATURES,
)


def calendar_request_scoring(spark: SparkSession, tables_dir: str, weight_set: str = "a_start") -> DataFrame:
    """Score requests with the calendar network, deriving its nine inputs from each requested time."""
    _, weights = start_weights(spark, tables_dir, weight_set)
    rows = model_rows(distinct_requests(spark, tables_dir))
    return with_prediction(rows, CALENDAR_FEATURES, weights).select("request_id", "prediction")


CALENDAR_REQUEST_SCORING_SQL = duckdb_network_sql(
    "a_start", 5, _calendar_source("scoring_requests", "request_id"), "request_id", CALENDAR_FEATURES
)


def two_input_nets_scoring(
    spark: SparkSession, tables_dir: str, weight_sets: Sequence[str] = TWO_INPUT_SETS
) -> DataFrame:
    """Every request scored under each two-input weight set, one row per (request, set).

    The sets share their inputs, so all of them run on the same Arrow batch
    in one pass over the requests; the result is then unpivoted.
    """
    requests = distinct_requests(spark, tables_dir).select("request_id", "processing_time", "carpark_id")
    cat = catalog(spark, tables_dir)
    scored = with_predictions(requests, RAW_FEATURES, {ws: cat.weights(ws)[1] for ws in weight_sets}, "pred_")
    return scored.unpivot(
        ["request_id"], [f"pred_{ws}" for ws in weight_sets], "weight_set", "prediction"
    ).withColumn("weight_set", F.regexp_replace("weight_set", "^pred_", ""))


TWO_INPUT_NETS_SCORING_SQL = " UNION ALL ".join(
    f"SELECT request_id, '{ws}' AS weight_set, prediction FROM ("
    + duckdb_network_sql(
        ws,
        n,
        "SELECT DISTINCT ON (request_id) request_id, carpark_id, processing_time FROM scoring_requests",
        "request_id",
        RAW_FEATURES,
    )
    + ")"
    for ws, n in (("b_start", 5), ("c_start", 2), ("d_start", 3), ("e_start", 4))
)


def forecast_grid_scoring(
    spark: SparkSession,
    tables_dir: str,
    weight_set: str = "a_start",
    start: str = "2025-01-01 00:00:00",
    hours: int = 168,
) -> DataFrame:
    """Hourly predictions for every observed car park over the week after the data.

    The grid is the distinct clean car parks times ``hours`` hour starts. The
    hour list is a fixed-size array exploded per car park, so the grid grows
    with the car parks and never pairs rows of a large table.
    """
    _, weights = start_weights(spark, tables_dir, weight_set)
    carparks = tables.observations(spark, tables_dir).filter(is_clean()).select("carpark_id").distinct()
    first = cal.utc_instant(start)
    grid = carparks.withColumn(
        "processing_time",
        F.explode(F.sequence(F.unix_seconds(first), F.unix_seconds(first) + F.lit((hours - 1) * 3600), F.lit(3600))),
    )
    rows = model_rows(grid)
    return with_prediction(rows, CALENDAR_FEATURES, weights).select(
        "carpark_id", F.timestamp_seconds("processing_time").alias("forecast_time"), "prediction"
    )


FORECAST_GRID_SCORING_SQL = (
    "SELECT carpark_id, make_timestamp(processing_time * 1000000) AS forecast_time, prediction FROM ("
    + duckdb_network_sql(
        "a_start",
        5,
        f"WITH {CLEAN_CTE}, c AS (SELECT DISTINCT carpark_id FROM clean), "
        "g AS (SELECT carpark_id, 1735689600 + 3600 * hh AS processing_time FROM c, range(168) t(hh)) "
        f"SELECT carpark_id, processing_time, {duckdb_calendar('processing_time')} FROM g",
        "carpark_id, processing_time",
        CALENDAR_FEATURES,
    )
    + ")"
)


def model_save_reload_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every valid weight set as a model, reload it and compare predictions on all requests.

    For the two-input sets every request with both inputs is scored before
    saving and after reloading, and the largest difference is reported.
    """
    requests = (
        distinct_requests(spark, tables_dir)
        .dropna(subset=list(RAW_FEATURES))
        .select("request_id", *RAW_FEATURES)
    )
    out = []
    for ws in valid_weight_sets(spark, tables_dir):
        spec, weights = start_weights(spark, tables_dir, ws)
        inputs = network_inputs(spec)
        original = MLPRegressionModel.from_weights(weights, list(inputs))
        reloaded = save_and_load(spark, original, scratch_path(spark, f"model-{ws}"))
        if inputs != RAW_FEATURES:
            continue
        both = reloaded.transform(original.transform(requests).withColumnRenamed("prediction", "before"))
        out.append(
            both.agg(
                F.lit(ws).alias("weight_set"),
                F.count(F.lit(1)).alias("rows_scored"),
                F.max(F.abs(F.col("prediction") - F.col("before"))).alias("max_abs_diff"),
            )
        )
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


# ---------------------------------------------------------------------------
# Losses and activations at fixed weights (several weight sets per scan)
# ---------------------------------------------------------------------------


def _clean_model_rows(spark, tables_dir) -> DataFrame:
    return model_rows(clean_readings(spark, tables_dir)).select(
        "reading_id", *ALL_FEATURES, F.col("slot_occupancy").alias("label")
    )


def _training_rows(spark, tables_dir) -> DataFrame:
    """Clean readings outside the test split, with every network input."""
    return _clean_model_rows(spark, tables_dir).filter(~is_test("reading_id"))


def _frame_for(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return training.training_frame(rows, [F.col(c) for c in inputs], F.col("label"))


def _all_inputs_frame(rows: DataFrame, extra=()) -> DataFrame:
    """Every network input as ``x0..`` (in ``ALL_FEATURES`` order) with the label as ``y``."""
    return training.training_frame(rows, [F.col(c) for c in ALL_FEATURES], F.col("label"), extra)


def _nets_to_evaluate(cat: NetworkCatalog, weight_sets: Sequence[str], thetas=None) -> list[training.NetToEvaluate]:
    nets = []
    for n, ws in enumerate(weight_sets):
        spec, weights = cat.weights(ws)
        columns = [ALL_FEATURES.index(c) for c in network_inputs(spec)]
        theta = weights.flat() if thetas is None else thetas[n]
        nets.append(training.NetToEvaluate(spec, theta, columns))
    return nets


def mse_at_start_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of every valid start weight set over all clean readings, in one scan."""
    cat = catalog(spark, tables_dir)
    sets = cat.valid_sets()
    stats = training.evaluation_pass(_all_inputs_frame(_clean_model_rows(spark, tables_dir)), _nets_to_evaluate(cat, sets))
    rows = [(ws, s[0].rows, s[0].sse / s[0].rows if s[0].rows else None) for ws, s in zip(sets, stats)]
    return spark.createDataFrame(rows, "weight_set string, rows long, mse double")


def _mse_sql(weight_set: str, layers: int, inputs: Sequence[str], extra_keys: str = "") -> str:
    source = (
        f"WITH {CLEAN_CTE} SELECT reading_id, slot_occupancy AS label, processing_time, carpark_id{extra_keys}, "
        f"{duckdb_calendar('processing_time')} FROM clean"
    )
    return duckdb_network_sql(weight_set, layers, source, f"reading_id, label{extra_keys}", inputs)


_VALID_SETS = (
    ("a_fresh", 5, CALENDAR_FEATURES),
    ("a_start", 5, CALENDAR_FEATURES),
    ("b_start", 5, RAW_FEATURES),
    ("c_start", 2, RAW_FEATURES),
    ("d_start", 3, RAW_FEATURES),
    ("e_start", 4, RAW_FEATURES),
)

MSE_AT_START_WEIGHTS_SQL = " UNION ALL ".join(
    f"SELECT '{ws}' AS weight_set, count(*) AS rows, avg((prediction - label) ^ 2) AS mse FROM ({_mse_sql(ws, n, inp)})"
    for ws, n, inp in _VALID_SETS
)


def holdout_mse_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test mean squared error of every valid start weight set on the 80/20 split, in one scan."""
    cat = catalog(spark, tables_dir)
    sets = cat.valid_sets()
    frame = _all_inputs_frame(
        _clean_model_rows(spark, tables_dir), [is_test("reading_id").cast("int").alias("group")]
    )
    stats = training.evaluation_pass(frame, _nets_to_evaluate(cat, sets), groups=2)
    rows = [
        (ws, split, s[g].rows, s[g].sse / s[g].rows if s[g].rows else None)
        for ws, s in zip(sets, stats)
        for g, split in ((0, "train"), (1, "test"))
    ]
    return spark.createDataFrame(rows, "weight_set string, split string, rows long, mse double")


HOLDOUT_MSE_FIXED_WEIGHTS_SQL = " UNION ALL ".join(
    f"SELECT '{ws}' AS weight_set, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split, count(*) AS rows, "
    f"avg((prediction - label) ^ 2) AS mse FROM ({_mse_sql(ws, n, inp, ', is_test')}) GROUP BY is_test"
    for ws, n, inp in _VALID_SETS
).replace("carpark_id, is_test,", f"carpark_id, {SPLIT_EXPR} AS is_test,")


def relu_dead_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean readings on which each ReLU unit of each valid weight set is inactive (x W + b <= 0)."""
    cat = catalog(spark, tables_dir)
    sets = cat.valid_sets()
    stats = training.evaluation_pass(_all_inputs_frame(_clean_model_rows(spark, tables_dir)), _nets_to_evaluate(cat, sets))
    rows = []
    for ws, s in zip(sets, stats):
        for k, counts in enumerate(s[0].inactive, start=1):
            if counts is None:
                continue
            for j, c in enumerate(counts):
                rows.append((ws, k, j, s[0].rows, int(c), float(c) / s[0].rows if s[0].rows else None))
    return spark.createDataFrame(rows, "weight_set string, layer int, j int, rows long, inactive long, share double")


# ---------------------------------------------------------------------------
# Exact optimiser steps from stored weights
# ---------------------------------------------------------------------------


def full_batch_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gradient of the training-split mean squared error at every valid start weight set, in one scan."""
    cat = catalog(spark, tables_dir)
    sets = cat.valid_sets()
    nets = _nets_to_evaluate(cat, sets)
    stats = training.evaluation_pass(_all_inputs_frame(_training_rows(spark, tables_dir)), nets, gradients=True)
    records = []
    for ws, net, s in zip(sets, nets, stats):
        grad = s[0].grad / s[0].rows
        records += [(ws, *r) for r in parameter_records(Weights.from_flat(net.spec, grad))]
    return spark.createDataFrame(
        records, "weight_set string, layer int, kind string, i int, j int, gradient double"
    )


def adam_full_batch_steps(spark: SparkSession, tables_dir: str, steps: int = 2) -> DataFrame:
    """Weights after ``steps`` full-batch Adam steps from every valid start weight set.

    All sets step together: each step is one scan computing every set's
    gradient at its current weights.
    """
    cat = catalog(spark, tables_dir)
    sets = cat.valid_sets()
    nets = _nets_to_evaluate(cat, sets)
    frame = _all_inputs_frame(_training_rows(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    adams = [kernel.AdamState(net.theta.shape[0]) for net in nets]
    for _ in range(steps):
        stats = training.evaluation_pass(frame, nets, gradients=True)
        for net, adam, s in zip(nets, adams, stats):
            net.theta = adam.step(net.theta, s[0].grad / s[0].rows)
    frame.unpersist()
    records = []
    for ws, net in zip(sets, nets):
        records += [(ws, *r) for r in parameter_records(Weights.from_flat(net.spec, net.theta))]
    return spark.createDataFrame(records, "weight_set string, layer int, kind string, i int, j int, value double")


# ---------------------------------------------------------------------------
# Training jobs
# ---------------------------------------------------------------------------


def regressor(
    spec: NetSpec,
    inputs: Sequence[str],
    label: str = "label",
    epochs: int = 50,
    batch_size: int = 2048,
    rate: float = 0.001,
    seed: int = 42,
    initial: Weights | None = None,
    scaled: bool = True,
    checkpoint_path: str = "",
    key: str = "reading_id",
) -> MLPRegressor:
    """The estimator the jobs use: shards by row key, scaled inputs and label folded back afterwards."""
    est = MLPRegressor(
        inputCols=list(inputs),
        labelCol=label,
        layers=spec.to_json(),
        maxEpoch=epochs,
        batchSize=batch_size,
        stepSize=rate,
        seed=seed,
        standardize=scaled,
        scaleLabel=scaled,
        keyCol=key,
        checkpointPath=checkpoint_path,
    )
    if initial is not None:
        est.setParams(initialWeights=initial.to_json())
    return est


def net_spec(spark: SparkSession, tables_dir: str, net: str) -> NetSpec:
    return catalog(spark, tables_dir).spec(net)


def _mse(label: str = "label"):
    return F.avg(F.pow(F.col("prediction") - F.col(label), 2))


def _errors(rows: DataFrame, inputs: Sequence[str], nets: dict[str, Weights]) -> tuple:
    """The number of rows and each network's mean squared error on them, in one pass."""
    errors = [F.avg(F.pow(F.col(f"prediction_{name}") - F.col("label"), 2)) for name in nets]
    return tuple(with_predictions(rows, inputs, nets).agg(F.count("*"), *errors).first())


def mlp_fit_any_shape(
    spark: SparkSession, tables_dir: str, net: str = "A", epochs: int = 50, batch_size: int = 2048, seed: int = 42
) -> DataFrame:
    """Fit any of the stored architectures on clean readings from Glorot-uniform weights; one row per parameter."""
    spec = net_spec(spark, tables_dir, net)
    rows = _clean_model_rows(spark, tables_dir)
    model = regressor(spec, network_inputs(spec), epochs=epochs, batch_size=batch_size, seed=seed).fit(rows)
    return model.parameters(spark)


def fit_from_start_weights(spark: SparkSession, tables_dir: str, weight_set: str = "a_start", epochs: int = 50) -> DataFrame:
    """Continue training from a stored weight set; a set that does not fit its network is refused."""
    spec, weights = start_weights(spark, tables_dir, weight_set)
    rows = _clean_model_rows(spark, tables_dir)
    model = regressor(spec, network_inputs(spec), epochs=epochs, initial=weights, scaled=False).fit(rows)
    return model.parameters(spark)


def training_loss_curve(spark: SparkSession, tables_dir: str, net: str = "A", epochs: int = 50) -> DataFrame:
    """Training loss after every epoch of fitting the calendar network on the training split."""
    spec = net_spec(spark, tables_dir, net)
    model = regressor(spec, network_inputs(spec), epochs=epochs).fit(_training_rows(spark, tables_dir))
    return spark.createDataFrame(model.history(), "epoch int, rows long, loss double")


def occupancy_calendar_model(
    spark: SparkSession, tables_dir: str, export_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Train the calendar network from the exported feature CSV, save it, reload it and score every clean reading.

    The export is read back with inferred types, matched to clean readings,
    split 80/20 by the hash split, and the network trains on the 80%. The
    model (with its input list) is written, then loaded by path in a
    separate step that scores all clean readings.
    """
    export = export_path or scratch_path(spark, "calendar-features")
    calendar_feature_export(spark, tables_dir, export)
    readings = tables.observations(spark, tables_dir)
    rows = (
        clean_export(read_feature_export(spark, export), readings.filter(is_clean()), partitions_for(readings))
        .select("reading_id", *CALENDAR_FEATURES, F.col("slot_occupancy"))
        .withColumn("is_test", is_test("reading_id"))
    )
    spec = net_spec(spark, tables_dir, "A")
    model = regressor(spec, CALENDAR_FEATURES, label="slot_occupancy").fit(rows.filter(~F.col("is_test")))
    path = model_path or scratch_path(spark, "occupancy-calendar-model")
    model.write().overwrite().save(path)
    loaded = MLPRegressionModel.load(path)
    return loaded.transform(rows).select("reading_id", "slot_occupancy", "prediction", "is_test")


def occupancy_raw_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train network B on (processing_time, carpark_id) over clean readings, save it, score every request."""
    spec = net_spec(spark, tables_dir, "B")
    model = regressor(spec, RAW_FEATURES).fit(_clean_model_rows(spark, tables_dir))
    path = model_path or scratch_path(spark, "occupancy-raw-model")
    model.write().overwrite().save(path)
    loaded = MLPRegressionModel.load(path)
    requests = distinct_requests(spark, tables_dir).select("request_id", *RAW_FEATURES)
    return loaded.transform(requests).select("request_id", "prediction")


def occupancy_holdout_fit(
    spark: SparkSession, tables_dir: str, epochs: int = 2, counts_path: str | None = None
) -> DataFrame:
    """Split clean readings 80/20, size network C from the feature columns and train it on the 80%.

    The features are every column but the label, the row key and the arrival
    time. The train and test row counts are written to ``counts_path`` (a
    table of ``split, rows``) and logged with the fit.
    """
    clean = clean_readings(spark, tables_dir).withColumn("is_test", is_test("reading_id"))
    features = [c for c in clean.columns if c not in ("slot_occupancy", "reading_id", "received_at", "is_test")]
    spec = net_spec(spark, tables_dir, "C")
    if spec.inputs != len(features):
        raise ValueError(f"network C takes {spec.inputs} inputs but the table has features {features}")
    path = counts_path or scratch_path(spark, "holdout-split-counts")
    clean.groupBy(F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split")).agg(
        F.count(F.lit(1)).alias("rows")
    ).write.mode("overwrite").parquet(path)
    counts = {r.split: r.rows for r in spark.read.parquet(path).collect()}
    log.info("hold-out split: %d train rows, %d test rows (%s)", counts.get("train", 0), counts.get("test", 0), path)
    train = clean.filter(~F.col("is_test")).withColumnRenamed("slot_occupancy", "label")
    model = regressor(spec, features, epochs=epochs).fit(train)
    return model.parameters(spark)


def _split_rows(spark, tables_dir):
    return _clean_model_rows(spark, tables_dir).withColumn("is_test", is_test("reading_id"))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the trained calendar network against the mean and profile baselines."""
    rows = _split_rows(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    spec = net_spec(spark, tables_dir, "A")
    model = regressor(spec, CALENDAR_FEATURES).fit(train)
    network = model.transform(test).agg(F.lit("network").alias("model"), F.count(F.lit(1)).alias("test_rows"), _mse().alias("test_mse"))
    train_mean = train.agg(F.avg("label")).scalar()
    mean = test.agg(
        F.lit("mean").alias("model"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.pow(train_mean - F.col("label"), 2)).alias("test_mse"),
    )
    prof_rows = profile_predictions(
        train.withColumnRenamed("label", "slot_occupancy"), test.withColumnRenamed("label", "slot_occupancy")
    )
    profile = prof_rows.agg(
        F.lit("profile").alias("model"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.pow(F.col("prediction") - F.col("slot_occupancy"), 2)).alias("test_mse"),
    )
    result = network.unionByName(mean).unionByName(profile)
    out = scratch_path(spark, "holdout-evaluation")
    result.write.mode("overwrite").parquet(out)
    rows.unpersist()
    return spark.read.parquet(out)


def per_carpark_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car park: test rows, mean test label and the trained calendar network's test error."""
    rows = _split_rows(spark, tables_dir)
    spec = net_spec(spark, tables_dir, "A")
    model = regressor(spec, CALENDAR_FEATURES).fit(rows.filter(~F.col("is_test")))
    scored = model.transform(rows.filter(F.col("is_test")))
    return scored.groupBy("carpark_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("mean_label"),
        _mse().alias("test_mse"),
    )


def two_input_net_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train networks B, C, D and E on one packed copy of the same raw inputs and compare their test errors in one pass."""
    rows = _split_rows(spark, tables_dir)
    epochs = {"B": 50, "C": 2, "D": 50, "E": 50}
    specs = {net: net_spec(spark, tables_dir, net) for net in epochs}
    network = regressor(specs["B"], RAW_FEATURES)
    maps = [{network.layers: specs[net].to_json(), network.maxEpoch: n} for net, n in epochs.items()]
    models = dict(zip(epochs, network.fit(rows.filter(~F.col("is_test")), maps)))
    n, *errors = _errors(rows.filter(F.col("is_test")), RAW_FEATURES, {net: model.network() for net, model in models.items()})
    results = [(net, spec.parameter_count, n, error) for (net, spec), error in zip(specs.items(), errors)]
    return spark.createDataFrame(results, "net string, parameters long, test_rows long, test_mse double")


def warm_start_retrain(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01 00:00:00", extra_epochs: int = 5
) -> DataFrame:
    """Train on readings received before ``cutoff``, save, reload, continue on later readings, save again."""
    cut = cal.utc_instant(cutoff)
    rows = model_rows(clean_readings(spark, tables_dir)).select(
        "reading_id", *CALENDAR_FEATURES, F.col("slot_occupancy").alias("label"), "received_at"
    )
    old, new = rows.filter(F.col("received_at") < cut), rows.filter(F.col("received_at") >= cut)
    spec = net_spec(spark, tables_dir, "A")
    base_path = scratch_path(spark, "calendar-model-base")
    regressor(spec, CALENDAR_FEATURES).fit(old).write().overwrite().save(base_path)
    base = MLPRegressionModel.load(base_path)
    retrained = regressor(spec, CALENDAR_FEATURES, epochs=extra_epochs, initial=base.network()).fit(new)
    retrained_path = scratch_path(spark, "calendar-model-retrained")
    retrained.write().overwrite().save(retrained_path)
    versions = {"base": base.network(), "retrained": MLPRegressionModel.load(retrained_path).network()}
    n, *errors = _errors(new, CALENDAR_FEATURES, versions)
    return spark.createDataFrame([(version, n, mse) for version, mse in zip(versions, errors)], "version string, new_rows long, new_mse double")


def training_resume_after_stop(
    spark: SparkSession, tables_dir: str, stop_after: int = 20, epochs: int = 50, checkpoint_path: str | None = None
) -> DataFrame:
    """Run a fit that stops after ``stop_after`` epochs, then resume it to ``epochs`` from its checkpoints.

    Returns the loss per epoch and which run trained it; the resumed run
    starts after the last saved epoch instead of from the start weights.
    """
    spec = net_spec(spark, tables_dir, "A")
    path = checkpoint_path or scratch_path(spark, "training-state")
    rows = _training_rows(spark, tables_dir)
    regressor(spec, CALENDAR_FEATURES, epochs=stop_after, checkpoint_path=path).fit(rows)
    resumed = regressor(spec, CALENDAR_FEATURES, epochs=epochs, checkpoint_path=path).fit(rows)
    return spark.createDataFrame(
        [(e, n, loss, "first" if e <= stop_after else "resumed") for e, n, loss in resumed.history()],
        "epoch int, rows long, loss double, run string",
    )


def holdout_fit_report(rows: DataFrame, spec: NetSpec, inputs: Sequence[str], label: str = "label") -> DataFrame:
    """Train on the non-test rows of ``rows`` and report test rows, test label variance and test error."""
    split = rows.withColumn("is_test", is_test("reading_id"))
    model = regressor(spec, inputs, label=label).fit(split.filter(~F.col("is_test")))
    scored = model.transform(split.filter(F.col("is_test")))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.var_pop(label).alias("label_variance"),
        F.avg(F.pow(F.col("prediction") - F.col(label), 2)).alias("test_mse"),
    )

