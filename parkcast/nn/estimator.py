"""Dense regression networks as Spark ML pipeline stages.

``MLPRegressor`` is an Estimator: ``fit`` trains a dense network of any
shape by mini-batch Adam on the mean squared error, with the rows spread
over shards (partitions) and the NumPy kernel running inside the tasks.
``MLPRegressionModel`` is the fitted Transformer: its forward pass runs on
Arrow batches of the input columns only, one matrix product per layer. Both
are ``DefaultParamsWritable`` / ``DefaultParamsReadable``: the architecture,
the input column list and every weight are Params, saved as JSON (which
round-trips doubles exactly) and restored from the path alone.

Training details
----------------
* Rows with a null input or label are rejected before anything else.
* Shards: rows are dealt by a seeded hash of ``keyCol`` (or of the
  row's input position) and sorted by it, one shard for each ``rowsPerShard``
  rows whatever the cluster, so a seeded fit repeats on the same data. A task
  takes several shards in turn where there are more than three for each core. The
  table is read once and packed into blocks of columns, which are persisted.
* With ``categories`` the first input column is a category number, as
  ``StringIndexer`` gives it, and the first layer learns a row of weights for each
  category. Training starts from the categories' mean labels. A category without
  training rows gets the average row, so it is predicted like an average one.
* Fitting several parameter maps (``fit(df, [map, ...])``, or through a Spark ML
  validator) packs the rows once and trains the networks side by side.
* Each epoch is one Spark job: every shard takes Adam steps on consecutive
  mini-batches of ``batchSize`` rows; parameters and Adam moments are then
  averaged by row count. A single shard has nothing to average, so its epochs
  run in one job.
* ``standardize`` trains on inputs scaled by the training rows' mean and
  sample deviation and ``scaleLabel`` on a scaled label; both are folded
  back into the first and last layer afterwards, so the fitted model
  always takes raw inputs and predicts raw labels.
* ``checkpointPath`` saves the training state after every epoch; a later
  ``fit`` with the same path resumes after the last saved epoch. A state of
  another network, other settings or other data is refused.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions.network import with_prediction
from parkcast.nn import kernel, training
from parkcast.nn.network import (
    ACTIVATIONS,
    InvalidWeightsError,
    LayerSpec,
    NetSpec,
    Weights,
    category_weights,
    glorot_uniform,
    parameter_frame,
)


#: Shards that a task takes at least before there are more than three tasks for each core.
SHARDS_PER_TASK = 20


class _NetworkParams(HasInputCols, HasPredictionCol):
    layers = Param(
        Params._dummy(),
        "layers",
        "architecture as [[fan_in, fan_out, activation], ...], input side first",
        typeConverter=TypeConverters.identity,
    )

    def getLayers(self) -> list:
        return self.getOrDefault(self.layers)


class _TrainingParams(_NetworkParams, HasLabelCol, HasSeed):
    initialWeights = Param(
        Params._dummy(),
        "initialWeights",
        "starting weights as [{'W': [[...]], 'b': [...], 'activation': ...}, ...]; Glorot-uniform if unset",
        typeConverter=TypeConverters.identity,
    )
    maxEpoch = Param(Params._dummy(), "maxEpoch", "passes over the training rows", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per Adam step", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "Adam learning rate", TypeConverters.toFloat)
    beta1 = Param(Params._dummy(), "beta1", "Adam first-moment decay", TypeConverters.toFloat)
    beta2 = Param(Params._dummy(), "beta2", "Adam second-moment decay", TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "Adam denominator offset", TypeConverters.toFloat)
    rowsPerShard = Param(
        Params._dummy(), "rowsPerShard", "training rows that take their steps in one task", TypeConverters.toInt
    )
    categories = Param(
        Params._dummy(), "categories", "categories of the first input column; 0 if it is a number", TypeConverters.toInt
    )
    parallelism = Param(Params._dummy(), "parallelism", "networks that train at the same time", TypeConverters.toInt)
    standardize = Param(Params._dummy(), "standardize", "train on standardised inputs", TypeConverters.toBoolean)
    scaleLabel = Param(Params._dummy(), "scaleLabel", "train on a scaled label", TypeConverters.toBoolean)
    keyCol = Param(Params._dummy(), "keyCol", "unique row key for shard assignment; empty uses the row's input position",
                   TypeConverters.toString)
    checkpointPath = Param(
        Params._dummy(), "checkpointPath", "folder for per-epoch training state; empty disables resuming",
        TypeConverters.toString,
    )


class MLPRegressor(Estimator, _TrainingParams, DefaultParamsReadable, DefaultParamsWritable):
    """Mini-batch Adam on mean squared error for a dense network of any shape."""

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            labelCol="label",
            predictionCol="prediction",
            maxEpoch=50,
            batchSize=2048,
            stepSize=0.001,
            beta1=0.9,
            beta2=0.999,
            epsilon=1e-8,
            rowsPerShard=100_000,
            categories=0,
            parallelism=4,
            standardize=False,
            scaleLabel=False,
            keyCol="",
            checkpointPath="",
            seed=42,
        )
        self._set(**kwargs)
        self.history: list[tuple[int, int, float]] = []

    def setParams(self, **kwargs) -> MLPRegressor:
        return self._set(**kwargs)

    # -- helpers ---------------------------------------------------------

    def _spec(self) -> NetSpec:
        spec = NetSpec.from_json("", self.getLayers())
        unknown = sorted({a for a in spec.activations if a not in ACTIVATIONS})
        if unknown:
            raise ValueError(f"unsupported activations {unknown}; use {list(ACTIVATIONS)}")
        for a, b in zip(spec.layers[:-1], spec.layers[1:]):
            if a.fan_out != b.fan_in:
                raise ValueError("layer widths do not chain")
        if spec.layers[-1].fan_out != 1:
            raise ValueError("the last layer must have one unit")
        if len(self.getInputCols()) != spec.inputs:
            raise ValueError(f"{len(self.getInputCols())} input columns for a network of {spec.inputs} inputs")
        categories = self.getOrDefault(self.categories)
        if categories:
            first = spec.layers[0]
            wide = LayerSpec(first.fan_in - 1 + categories, first.fan_out, first.activation)
            spec = NetSpec(spec.name, (wide, *spec.layers[1:]))
        return spec

    def _start_weights(self, spec: NetSpec, scaling: _Scaling, totals: np.ndarray | None) -> Weights:
        """Starting weights in the space training runs in.

        Given weights act on raw inputs and labels, so they are converted into
        the scaled space (the network's function is unchanged); random
        Glorot-uniform weights are drawn for the scaled space directly, and the
        categories' mean labels are scaled.
        """
        if self.isDefined(self.initialWeights) and self.getOrDefault(self.initialWeights):
            w = Weights.from_json(self.getOrDefault(self.initialWeights))
            if w.spec.to_json() != spec.to_json():
                raise InvalidWeightsError(
                    f"initial weights of shape {w.spec.to_json()} do not fit the network {spec.to_json()}"
                )
            return scaling.to_scaled(w)
        seed = int(self.getOrDefault(self.seed))
        if totals is None:
            return glorot_uniform(spec, seed)
        rows, labels = totals
        means = np.where(rows > 0, labels / np.maximum(rows, 1), labels.sum() / max(1, rows.sum()))
        weights = category_weights(spec, (means - scaling.shift[-1]) / scaling.scale[-1], seed)
        # Nothing is learned of an input that never varies, so it must not count when it does later.
        weights.W[0][len(rows) :][scaling.deviations[scaling.numbers] == 0] = 0.0
        return weights

    def _pack(self, dataset: DataFrame) -> _Packed:
        """The training rows in persisted shards, with the moments of their columns."""
        inputs = list(self.getInputCols())
        label = self.getLabelCol()
        key = self.getOrDefault(self.keyCol)
        keep = inputs + [label] + ([key] if key and key not in inputs + [label] else [])
        rows = dataset.select(*keep).dropna(subset=inputs + [label])
        # Without a key, the row's position in its input partition spreads even
        # identical rows evenly; it repeats on the same input partitioning.
        seed = int(self.getOrDefault(self.seed))
        order = F.xxhash64(F.lit(seed), F.col(key) if key else F.monotonically_increasing_id())
        frame = training.training_frame(rows, [F.col(c) for c in inputs], F.col(label), [order.alias("_order")])
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n_shards = max(1, math.ceil(frame.count() / self.getOrDefault(self.rowsPerShard)))
            tasks = _tasks_for(dataset.sparkSession, n_shards)
            dealt = frame.withColumn("shard", F.pmod("_order", F.lit(n_shards)))
            dealt = dealt.repartitionById(tasks, F.floor(F.col("shard") * tasks / n_shards).cast("int"))
            place = training.place(F.col("shard"), F.col("_order"), n_shards)
            shards = training.pack_blocks(dealt.withColumn("place", place).sortWithinPartitions("place"))
            shards = shards.persist(StorageLevel.MEMORY_AND_DISK)
            width, categories = len(inputs) + 1, self.getOrDefault(self.categories)
            moments = training.column_moments(shards, width, tasks)
            totals = training.category_totals(shards, tasks, categories) if categories else None
            return _Packed(shards, n_shards, tasks, moments, totals)
        finally:
            frame.unpersist()

    def _fit(self, dataset: DataFrame) -> MLPRegressionModel:
        self._spec()
        packed = self._pack(dataset)
        try:
            return self._train(packed)
        finally:
            packed.shards.unpersist()

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, MLPRegressionModel]]:
        """One model per parameter map, all trained on one packed copy of the rows.

        Maps that change which rows are packed, or how, are fitted one by one.
        """
        packing = {self.inputCols, self.labelCol, self.keyCol, self.seed, self.rowsPerShard, self.categories}
        if any(packing & set(changes) for changes in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        packed = self._pack(dataset)
        train = inheritable_thread_target(dataset.sparkSession)(lambda changes: self.copy(changes)._train(packed))
        try:
            with ThreadPool(max(1, min(len(paramMaps), self.getOrDefault(self.parallelism)))) as pool:
                return iter(list(enumerate(pool.map(train, paramMaps, chunksize=1))))
        finally:
            packed.shards.unpersist()

    def _identity(self, spec: NetSpec, scaling: _Scaling) -> dict:
        """What a saved training state must agree with to be resumed."""
        g = self.getOrDefault
        names = ("inputCols", "labelCol", "seed", "batchSize", "rowsPerShard", "stepSize", "standardize", "scaleLabel", "categories")
        data = {"rows": scaling.rows, "means": scaling.means.tolist(), "deviations": scaling.deviations.tolist()}
        return {"layers": spec.to_json()} | {name: g(getattr(self, name)) for name in names} | data

    def _train(self, packed: _Packed) -> MLPRegressionModel:
        g = self.getOrDefault
        spark, spec = packed.shards.sparkSession, self._spec()
        scaling = _Scaling(*packed.moments, g(self.standardize), g(self.scaleLabel), spec.layers[-1].activation, g(self.categories))
        ckpt = g(self.checkpointPath)
        identity = self._identity(spec, scaling)
        state = _load_checkpoint(spark, ckpt) if ckpt else None
        if state is not None:
            _check_identity(state["identity"], identity)
            scaling.means, scaling.deviations = (np.array(state["identity"][k]) for k in ("means", "deviations"))
            theta = np.array(state["theta"])
            moments = {k: state[k] for k in ("m", "v", "t")}
            history = [tuple(h) for h in state["history"]]
            done = state["epoch"]
        else:
            theta = self._start_weights(spec, scaling, packed.category_totals).flat()
            moments, history, done = {}, [], 0
        adam = kernel.AdamState(theta.shape[0], g(self.stepSize), g(self.beta1), g(self.beta2), g(self.epsilon), **moments)
        while done < g(self.maxEpoch):
            count = g(self.maxEpoch) - done if packed.n_shards == 1 and not ckpt else 1
            results = training.adam_epochs(
                packed.shards, packed.n_shards, packed.tasks, spec, theta, adam, g(self.batchSize), scaling.shift, scaling.scale, count
            )
            for res in results:
                done += 1
                history.append((done, res.rows, res.loss * scaling.loss_factor))
            theta = results[-1].theta
            adam.m, adam.v, adam.t = results[-1].m, results[-1].v, results[-1].t
            if ckpt:
                _save_checkpoint(spark, ckpt, done, theta, adam, history, identity)
        fitted = scaling.to_raw(Weights.from_flat(spec, theta))
        if packed.category_totals is not None:
            rows = packed.category_totals[0]
            own = fitted.W[0][: len(rows)]
            own[rows == 0] = rows @ own / max(1, rows.sum())
        model = MLPRegressionModel(
            inputCols=list(self.getInputCols()),
            predictionCol=self.getPredictionCol(),
            layers=spec.to_json(),
            weights=fitted.to_json(),
            trainingHistory=[list(h) for h in history],
        )
        self.history = history
        return model


class MLPRegressionModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted dense network; ``transform`` appends the prediction (null if an input is null)."""

    weights = Param(Params._dummy(), "weights", "per layer {'W', 'b', 'activation'}", TypeConverters.identity)
    trainingHistory = Param(
        Params._dummy(), "trainingHistory", "[[epoch, rows, loss], ...] of the fit", TypeConverters.identity
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(predictionCol="prediction", trainingHistory=[])
        self._set(**kwargs)

    @staticmethod
    def from_weights(weights: Weights, input_cols: list[str], prediction_col: str = "prediction") -> MLPRegressionModel:
        return MLPRegressionModel(
            inputCols=list(input_cols),
            predictionCol=prediction_col,
            layers=weights.spec.to_json(),
            weights=weights.to_json(),
        )

    def network(self) -> Weights:
        return Weights.from_json(self.getOrDefault(self.weights))

    def history(self) -> list[tuple[int, int, float]]:
        return [tuple(h) for h in self.getOrDefault(self.trainingHistory)]

    def parameters(self, spark: SparkSession, value_col: str = "value") -> DataFrame:
        return parameter_frame(spark, self.network(), value_col)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(dataset, list(self.getInputCols()), self.network(), self.getPredictionCol())


def _tasks_for(spark: SparkSession, n_shards: int) -> int:
    """Tasks of an epoch: enough to keep the cores busy, but few, since starting one takes longer than a shard's steps."""
    enough = max(3 * spark.sparkContext.defaultParallelism, math.ceil(n_shards / SHARDS_PER_TASK))
    return min(n_shards, enough, int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass
class _Packed:
    """Persisted training rows and what is known of them before training."""

    shards: DataFrame
    n_shards: int
    tasks: int
    moments: tuple[int, np.ndarray, np.ndarray]
    category_totals: np.ndarray | None


# ---------------------------------------------------------------------------
# Input and label scaling, folded in and out of the weights
# ---------------------------------------------------------------------------


class _Scaling:
    """Shift and scale of the input columns and the label, from their moments; a category stays as it is."""

    def __init__(self, rows, means, deviations, standardize, scale_label, output_activation, categories=0):
        self.rows, self.means, self.deviations = rows, means, deviations
        self.standardize, self.scale_label = standardize, scale_label
        self.center_label = scale_label and output_activation == "linear"
        self.numbers = slice(1 if categories else 0, -1)
        self.first_number = categories

    @property
    def _used(self) -> np.ndarray:
        used = np.array([self.standardize] * (len(self.means) - 1) + [self.scale_label])
        used[: self.numbers.start] = False
        return used

    @property
    def shift(self) -> np.ndarray:
        centered = self._used
        centered[-1] = self.center_label
        return np.where(centered, self.means, 0.0)

    @property
    def scale(self) -> np.ndarray:
        usable = self._used & np.isfinite(self.deviations) & (self.deviations > 0)
        return np.where(usable, self.deviations, 1.0)

    @property
    def loss_factor(self) -> float:
        return float(self.scale[-1] ** 2)

    def to_scaled(self, w: Weights) -> Weights:
        w, shift, scale = w.copy(), self.shift, self.scale
        numbers = w.W[0][self.first_number :]
        w.b[0] = w.b[0] + shift[self.numbers] @ numbers
        numbers *= scale[self.numbers, None]
        w.W[-1] = w.W[-1] / scale[-1]
        w.b[-1] = (w.b[-1] - shift[-1]) / scale[-1]
        return w

    def to_raw(self, w: Weights) -> Weights:
        w, shift, scale = w.copy(), self.shift, self.scale
        w.W[-1] = w.W[-1] * scale[-1]
        w.b[-1] = w.b[-1] * scale[-1] + shift[-1]
        numbers = w.W[0][self.first_number :]
        numbers /= scale[self.numbers, None]
        w.b[0] = w.b[0] - shift[self.numbers] @ numbers
        return w


# ---------------------------------------------------------------------------
# Per-epoch training state, for resuming an interrupted fit
# ---------------------------------------------------------------------------


def _save_checkpoint(spark: SparkSession, path: str, epoch: int, theta, adam, history, identity) -> None:
    state = {
        "identity": identity,
        "epoch": epoch,
        "theta": np.asarray(theta).tolist(),
        "m": adam.m.tolist(),
        "v": adam.v.tolist(),
        "t": adam.t,
        "history": [list(h) for h in history],
    }
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path.rstrip('/')}/epoch={epoch:06d}"
    )


def _check_identity(saved: dict, own: dict) -> None:
    """Refuse to resume a state that another network, other settings or other data left."""

    def same(a, b) -> bool:
        if isinstance(a, list) and isinstance(b, list | tuple):
            return len(a) == len(b) and all(map(same, a, b))
        return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b

    other = [name for name, value in own.items() if not same(saved.get(name), value)]
    if other:
        raise ValueError(f"the saved training state differs in {', '.join(other)}; choose another checkpointPath")


def _load_checkpoint(spark: SparkSession, path: str) -> dict | None:
    try:
        saved = spark.read.text(path.rstrip("/"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if "epoch" not in saved.columns:
        return None
    latest = saved.orderBy(F.col("epoch").desc()).select("value").first()
    return json.loads(latest[0]) if latest else None
