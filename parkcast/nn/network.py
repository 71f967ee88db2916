"""Dense network architectures and weight sets.

A network is a chain of dense layers; layer ``l`` computes
``activation(x W + b)`` with ``W`` laid out ``W[input][output]`` and the
activation either ``relu`` (``max(v, 0)``) or ``linear``. Architectures and
starting weights live in small tables (one row per layer); these helpers
read both tables into a catalog, check weight sets against their network
and convert between the table form, NumPy arrays and one flat parameter
vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVATIONS = ("relu", "linear")


@dataclass(frozen=True)
class LayerSpec:
    fan_in: int
    fan_out: int
    activation: str


@dataclass(frozen=True)
class NetSpec:
    name: str
    layers: tuple[LayerSpec, ...]

    @property
    def inputs(self) -> int:
        return self.layers[0].fan_in

    @property
    def parameter_count(self) -> int:
        return sum(layer.fan_in * layer.fan_out + layer.fan_out for layer in self.layers)

    @property
    def activations(self) -> tuple[str, ...]:
        return tuple(layer.activation for layer in self.layers)

    def to_json(self) -> list[list]:
        return [[layer.fan_in, layer.fan_out, layer.activation] for layer in self.layers]

    @staticmethod
    def from_json(name: str, layers: list[list]) -> NetSpec:
        return NetSpec(name, tuple(LayerSpec(int(a), int(b), str(c)) for a, b, c in layers))

    @staticmethod
    def dense(name: str, widths: list[int], hidden: str = "relu", output: str = "linear") -> NetSpec:
        """A chain of dense layers from a list of widths, input first."""
        acts = [hidden] * (len(widths) - 2) + [output]
        return NetSpec(name, tuple(LayerSpec(a, b, act) for a, b, act in zip(widths[:-1], widths[1:], acts)))


@dataclass
class Weights:
    """Weights of one network: per layer ``W`` (fan_in x fan_out), ``b`` (fan_out) and activation."""

    W: list[np.ndarray]
    b: list[np.ndarray]
    activations: list[str]

    @property
    def spec(self) -> NetSpec:
        return NetSpec(
            "", tuple(LayerSpec(w.shape[0], w.shape[1], a) for w, a in zip(self.W, self.activations))
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(self.W, self.b)])

    @staticmethod
    def from_flat(spec: NetSpec, theta: np.ndarray) -> Weights:
        Ws, bs, pos = [], [], 0
        for layer in spec.layers:
            n = layer.fan_in * layer.fan_out
            Ws.append(np.array(theta[pos : pos + n], dtype=np.float64).reshape(layer.fan_in, layer.fan_out))
            pos += n
            bs.append(np.array(theta[pos : pos + layer.fan_out], dtype=np.float64))
            pos += layer.fan_out
        return Weights(Ws, bs, list(spec.activations))

    def to_json(self) -> list[dict]:
        return [
            {"W": w.tolist(), "b": b.tolist(), "activation": a} for w, b, a in zip(self.W, self.b, self.activations)
        ]

    @staticmethod
    def from_json(layers: list[dict]) -> Weights:
        return Weights(
            [np.array(layer["W"], dtype=np.float64) for layer in layers],
            [np.array(layer["b"], dtype=np.float64) for layer in layers],
            [str(layer["activation"]) for layer in layers],
        )

    def copy(self) -> Weights:
        return Weights([w.copy() for w in self.W], [b.copy() for b in self.b], list(self.activations))


def glorot_uniform(spec: NetSpec, seed: int) -> Weights:
    """Weights drawn from U(-sqrt(6/(fan_in+fan_out)), +...) per layer, biases zero."""
    rng = np.random.default_rng(seed)
    Ws, bs = [], []
    for layer in spec.layers:
        limit = math.sqrt(6.0 / (layer.fan_in + layer.fan_out))
        Ws.append(rng.uniform(-limit, limit, size=(layer.fan_in, layer.fan_out)))
        bs.append(np.zeros(layer.fan_out))
    return Weights(Ws, bs, list(spec.activations))


def category_weights(spec: NetSpec, levels: np.ndarray, seed: int) -> Weights:
    """Starting weights of a network that predicts the level of each category before any training.

    The first layer has a row for each of the ``levels`` before those of the
    other inputs. The first unit of every layer hands the level on, the other
    units start at random and see it too, so training begins with what tells
    the categories apart instead of having to find it.
    """
    first, n = spec.layers[0], len(levels)
    numbers = LayerSpec(first.fan_in - n + 1, first.fan_out, first.activation)
    weights, rng = glorot_uniform(NetSpec(spec.name, (numbers, *spec.layers[1:])), seed), np.random.default_rng(seed)
    own = levels[:, None] * rng.uniform(-0.8, 0.8, first.fan_out)
    weights.W[0] = np.concatenate([own, weights.W[0][1:]])
    least = levels.min(initial=0.0) if len(spec.layers) > 1 else 0.0
    weights.W[0][:, 0] = 0.0
    weights.W[0][:n, 0] = levels - least
    for W in weights.W[1:]:
        W[:, 0] = 0.3 * W[:, 0] if W is weights.W[-1] else 0.0
        W[0, 0] = 1.0
    weights.b[-1][0] = least
    return weights


# ---------------------------------------------------------------------------
# Reading architectures and weight sets from their tables
# ---------------------------------------------------------------------------


def weight_rows_problem(spec: NetSpec | None, rows: list) -> str | None:
    """First reason the layer rows do not fit ``spec``, or None; same checks and order as the table report."""
    if spec is None:
        return "unknown_net"
    if sorted(r.layer for r in rows) != list(range(1, len(spec.layers) + 1)):
        return "layer_count"
    by_layer = {r.layer: r for r in rows}
    for k, layer in enumerate(spec.layers, start=1):
        r = by_layer[k]
        if r.weights is None or len(r.weights) != layer.fan_in:
            return "shape"
        if any(row is None or len(row) != layer.fan_out for row in r.weights):
            return "shape"
        if r.bias is None or len(r.bias) != layer.fan_out:
            return "shape"
    for k, layer in enumerate(spec.layers, start=1):
        if by_layer[k].activation != layer.activation:
            return "activation"
    for r in rows:
        values = [v for row in r.weights for v in row] + list(r.bias)
        if any(v is None or not math.isfinite(v) for v in values):
            return "not_finite"
    return None


class InvalidWeightsError(ValueError):
    """A stored weight set does not match the architecture of the network it names."""


PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def parameter_records(weights: Weights) -> list[tuple]:
    """One ``(layer, kind, i, j, value)`` record per parameter; biases have i = 0."""
    out = []
    for k, (w, b) in enumerate(zip(weights.W, weights.b), start=1):
        out += [(k, "W", i, j, float(w[i, j])) for i in range(w.shape[0]) for j in range(w.shape[1])]
        out += [(k, "b", 0, j, float(b[j])) for j in range(b.shape[0])]
    return out


def parameter_frame(spark: SparkSession, weights: Weights, value_col: str = "value") -> DataFrame:
    """The parameters as a small DataFrame (its size is the network's parameter count)."""
    schema = T.StructType(PARAMETER_SCHEMA.fields[:-1] + [T.StructField(value_col, T.DoubleType())])
    return spark.createDataFrame(parameter_records(weights), schema)


@dataclass
class NetworkCatalog:
    """Every architecture and weight set of the two metadata tables, read once."""

    nets: dict[str, NetSpec | None]
    sets: dict[str, tuple[str, list]]

    def problem(self, weight_set: str) -> str | None:
        net, rows = self.sets[weight_set]
        return weight_rows_problem(self.nets.get(net), rows)

    def valid_sets(self) -> list[str]:
        return sorted(ws for ws in self.sets if self.problem(ws) is None)

    def spec(self, net: str) -> NetSpec:
        spec = self.nets.get(net)
        if spec is None:
            raise ValueError(f"network {net!r} is not defined or its layers are not numbered 1..n")
        return spec

    def weights(self, weight_set: str) -> tuple[NetSpec, Weights]:
        """A weight set and its network; a set that does not fit is refused with ``InvalidWeightsError``."""
        if weight_set not in self.sets:
            raise ValueError(f"weight set {weight_set!r} does not exist")
        net, rows = self.sets[weight_set]
        problem = self.problem(weight_set)
        if problem is not None:
            raise InvalidWeightsError(f"weight set {weight_set!r} does not fit network {net!r}: {problem}")
        weights = Weights(
            [np.array(r.weights, dtype=np.float64) for r in rows],
            [np.array(r.bias, dtype=np.float64) for r in rows],
            [r.activation for r in rows],
        )
        return self.nets[net], weights


def load_catalog(net_layers: DataFrame, net_weights: DataFrame) -> NetworkCatalog:
    """Read both metadata tables (one row per layer, a fixed handful of rows) into a catalog."""
    by_net: dict[str, dict[int, object]] = {}
    for r in net_layers.collect():
        by_net.setdefault(r.net, {})[r.layer] = r
    nets: dict[str, NetSpec | None] = {}
    for net, layers in by_net.items():
        if sorted(layers) != list(range(1, len(layers) + 1)):
            nets[net] = None
            continue
        nets[net] = NetSpec(
            net, tuple(LayerSpec(layers[k].fan_in, layers[k].fan_out, layers[k].activation) for k in sorted(layers))
        )
    by_set: dict[str, dict[int, object]] = {}
    for r in net_weights.collect():
        by_set.setdefault(r.weight_set, {})[r.layer] = r
    sets = {ws: (next(iter(rows.values())).net, [rows[k] for k in sorted(rows)]) for ws, rows in by_set.items()}
    return NetworkCatalog(nets, sets)
