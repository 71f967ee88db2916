"""Distributed passes over a training table: column moments, gradients and Adam epochs.

The training rows never leave the executors. Each pass is one Spark job in
which every task runs the NumPy kernel over its own rows and makes one vector
of sums, as long as the network has parameters. The vectors are added up in the
order of their partitions: on the executors until a few hundred short ones or a long
one are left, which go to the driver. Few tasks of a small network need no shuffle for it.

In ``adam_epochs`` every shard takes mini-batch Adam steps of its own from the
same start, and the resulting parameters and moments are averaged by row count.
A task takes its shards in turn, so their number doesn't bound the tasks'.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.nn import kernel
from parkcast.nn.network import NetSpec

_SUMS_SCHEMA = "part int, slice int, sums array<double>"
# Vectors that one task adds up; more of them are added in several levels.
FAN_IN = 256
# Numbers of a vector that are added up together.
SLICE = 8192
# Numbers that all tasks together may send to the driver; more are added on the executors first.
DIRECT = 100_000


def training_frame(
    df: DataFrame,
    inputs: Sequence[Column],
    label: Column,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Columns ``x0..x{n-1}`` and ``y`` as doubles (the layout the kernel reads), plus ``extra``."""
    cols = [c.cast("double").alias(f"x{i}") for i, c in enumerate(inputs)] + [label.cast("double").alias("y")]
    return df.select(*cols, *extra)


def _input_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("x") and c[1:].isdigit()]


def _sums(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's vector in slices, numbered by its partition."""
    part = TaskContext.get().partitionId()
    for i in range(0, len(values), SLICE):
        yield _slice(part, i // SLICE, values[i : i + SLICE])


def _slice(part: int, number: int, values: np.ndarray) -> pa.RecordBatch:
    schema = pa.schema([("part", pa.int32()), ("slice", pa.int32()), ("sums", pa.list_(pa.float64()))])
    return pa.RecordBatch.from_pydict({"part": [part], "slice": [number], "sums": [values]}, schema=schema)


def _add_up(parts: DataFrame, size: int, tasks: int = FAN_IN**2) -> np.ndarray:
    """Sum of the tasks' vectors in partition order.

    They are added on the executors, slice by slice, until ``FAN_IN`` at most are
    left that have ``DIRECT`` numbers together, or one.
    """

    def add(table: pa.Table) -> pa.Table:
        part, number = table["part"][0].as_py() // FAN_IN, table["slice"][0].as_py()
        total = np.zeros(len(table["sums"][0]))
        for sums in table.sort_by("part")["sums"]:
            total += sums.values.to_numpy()
        return pa.Table.from_batches([_slice(part, number, total)])

    while tasks > FAN_IN or (tasks > 1 and tasks * size > DIRECT):
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN).alias("group"), "slice").applyInArrow(add, _SUMS_SCHEMA)
        tasks = -(-tasks // FAN_IN)
    out, table = np.zeros(size), parts.toArrow().sort_by("part")
    for number, sums in zip(table["slice"].to_pylist(), table["sums"]):
        out[number * SLICE : (number + 1) * SLICE] += sums.values.to_numpy()
    return out


def gradient_pass(data: DataFrame, spec: NetSpec, theta: np.ndarray) -> tuple[np.ndarray, float, int]:
    """Gradient of the summed squared error over every row of ``data``, that sum and the row count."""
    stats = evaluation_pass(data, [NetToEvaluate(spec, theta, list(range(spec.inputs)))], gradients=True)[0][0]
    return stats.grad, stats.sse, stats.rows


@dataclass
class EpochResult:
    theta: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: int
    rows: int
    loss: float


def place(shard: Column, order: Column, n_shards: int) -> Column:
    """One number that sorts rows by shard and then by the first bits of their order.

    Spark sorts by a single number without comparing rows, which is several times faster
    than by several columns. ``pack_blocks`` settles the few ties.
    """
    bits = 62 - n_shards.bit_length()
    return F.shiftleft(shard, bits) + F.shiftright(order, 64 - bits) + F.lit(1 << (bits - 1))


_BLOCK_SCHEMA = "shard long, rows int, types string, block binary"


def _narrow(values: np.ndarray) -> np.ndarray:
    """The values in the smallest number type that holds each of them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        return next((x for x in map(values.astype, ("i1", "i2", "i4", "f4")) if np.array_equal(x, values)), values)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by ``place``, with the rows of a place in the order of all columns."""

    def sort(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        places = np.concatenate([rb["place"].to_numpy() for rb in held])
        if (places[1:] != places[:-1]).all():
            return held
        names = held[0].schema.names
        first = ["place", "_order"]
        order = first + [name for name in names if name not in first]
        return pa.Table.from_batches(held).sort_by([(name, "ascending") for name in order]).combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for rb in batches:
        if rb.num_rows == 0:
            continue
        if held and held[-1]["place"][-1] != rb["place"][0]:
            yield from sort(held)
            held = []
        held.append(rb)
    if held:
        yield from sort(held)


def pack_blocks(shards: DataFrame) -> DataFrame:
    """Each partition's rows as blocks of packed columns ``x0.. y``, in partition order.

    A block holds the rows of one ``shard`` in an Arrow batch (of
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows). Training passes read the blocks instead of converting
    every row to Arrow again in every epoch; partitioning and row order are
    those of ``shards``. A column takes the bytes its values need, so that more rows stay in memory.
    Rows sorted by a column ``place`` alone are put in the order of ``_order`` and their values where places tie.
    """
    names = _input_names(shards)
    n_in = len(names)
    schema = pa.schema([("shard", pa.int64()), ("rows", pa.int32()), ("types", pa.string()), ("block", pa.binary())])

    placed = ["place", "_order"] if "place" in shards.columns else []

    def task(batches):
        for rb in _settled(batches) if placed else batches:
            if rb.num_rows == 0:
                continue
            columns = [rb.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(n_in + 1)]
            shard = rb.column(n_in + 1).to_numpy()
            starts = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1))
            for start, end in zip(starts, [*starts[1:], len(shard)]):
                parts = [_narrow(column[start:end]) for column in columns]
                kinds, block = "".join(x.dtype.char for x in parts), b"".join(x.tobytes() for x in parts)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((shard[start], end - start, kinds, block), schema)], schema=schema)

    return shards.select(*names, "y", "shard", *placed).mapInArrow(task, _BLOCK_SCHEMA)


def _unpack(batches):
    """The shard and the columns of every packed block."""
    for rb in batches:
        for shard, rows, kinds, block in zip(*(column.to_pylist() for column in rb.columns)):
            starts = np.cumsum([0, *(rows * np.dtype(kind).itemsize for kind in kinds)])
            yield shard, [np.frombuffer(block, kind, rows, start) for kind, start in zip(kinds, starts)]


def column_moments(shards: DataFrame, width: int, tasks: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sample deviations of the packed columns."""

    def moments(center: np.ndarray) -> np.ndarray:
        def task(batches):
            total = np.zeros(1 + 2 * width)
            for _, columns in _unpack(batches):
                apart = [column - middle for column, middle in zip(columns, center)]
                total += [len(apart[0]), *(x.sum() for x in apart), *(x @ x for x in apart)]
            yield from _sums(total)

        return _add_up(shards.mapInArrow(task, _SUMS_SCHEMA), 1 + 2 * width, tasks)

    total = moments(np.zeros(width))
    rows = int(total[0])
    if rows == 0:
        return 0, np.zeros(width), np.zeros(width)
    means = total[1 : width + 1] / rows
    # A second pass around the means keeps the digits that large values would lose.
    return rows, means, np.sqrt(moments(means)[width + 1 :] / max(1, rows - 1))


def category_totals(shards: DataFrame, tasks: int, categories: int) -> np.ndarray:
    """Rows and summed labels of each category, which is the first packed column."""

    def task(batches):
        total = np.zeros((2, categories))
        for _, (category, *_, label) in _unpack(batches):
            total += [np.bincount(category.astype(np.int64), weights, categories) for weights in (None, label)]
        yield from _sums(total.ravel())

    return _add_up(shards.mapInArrow(task, _SUMS_SCHEMA), 2 * categories, tasks).reshape(2, categories)


def adam_epochs(
    shards: DataFrame,
    n_shards: int,
    tasks: int,
    spec: NetSpec,
    theta: np.ndarray,
    adam: kernel.AdamState,
    batch_size: int,
    shift: np.ndarray,
    scale: np.ndarray,
    epochs: int = 1,
) -> list[EpochResult]:
    """Epochs of Adam steps on ``batch_size`` rows in every packed shard, averaged by rows after each.

    Columns are shifted and scaled on the way into the network. Several epochs
    in one job keep the shard in memory and don't exchange parameters between
    them, which leaves a single shard's result the same.
    """
    size, n_in = len(theta), len(shift) - 1
    m0, v0, t0 = adam.m.copy(), adam.v.copy(), adam.t
    rate, b1, b2, eps = adam.rate, adam.beta1, adam.beta2, adam.epsilon

    def train(gradient, blocks) -> np.ndarray:
        state = kernel.AdamState(size, rate, b1, b2, eps, m=m0, v=v0, t=t0)
        blocks = (columns for _, columns in blocks)
        blocks = list(blocks) if epochs > 1 else blocks
        th, total = theta, []
        for _ in range(epochs):
            th, rows, loss = kernel.local_adam_pass(gradient, th, state, blocks, batch_size, shift, scale)
            share = rows if n_shards > 1 else 1.0
            total += [[rows, loss, share * state.t], share * th, share * state.m, share * state.v]
        return np.concatenate(total)

    def task(batches):
        total = np.zeros(epochs * (3 + 3 * size))
        gradient = kernel.Gradient(spec, n_in, min(batch_size, kernel.PIECE))
        for _, blocks in groupby(_unpack(batches), lambda block: block[0]):
            total += train(gradient, blocks)
        yield from _sums(total)

    total = _add_up(shards.mapInArrow(task, _SUMS_SCHEMA), epochs * (3 + 3 * size), tasks).reshape(epochs, -1)
    results = []
    for row in total:
        rows, loss, steps = row[:3]
        if rows == 0:
            raise ValueError("no training rows")
        share = rows if n_shards > 1 else 1.0
        th, m, v = row[3:].reshape(3, size) / share
        results.append(EpochResult(th, m, v, round(steps / share), int(rows), float(loss / rows)))
    return results


@dataclass
class NetToEvaluate:
    """One network to evaluate in a shared pass: its spec, flat parameters and input column positions."""

    spec: NetSpec
    theta: np.ndarray
    columns: list[int]

    @property
    def relu_units(self) -> int:
        return sum(layer.fan_out for layer in self.spec.layers if layer.activation == "relu")

    def width(self, gradients: bool) -> int:
        return 2 + self.relu_units + (self.theta.shape[0] if gradients else 0)


@dataclass
class NetStats:
    rows: int
    sse: float
    inactive: list[np.ndarray]
    grad: np.ndarray | None


def evaluation_pass(
    frame: DataFrame,
    nets: Sequence[NetToEvaluate],
    groups: int = 1,
    gradients: bool = False,
) -> list[list[NetStats]]:
    """Evaluate several networks over the rows of ``frame`` in one scan.

    ``frame`` has input columns ``x0..`` and ``y``, and with ``groups > 1`` an
    integer ``group`` column in ``[0, groups)``. Every task returns one vector
    of sums per network and group: rows, summed squared error, the count of
    rows on which each ReLU unit's pre-activation is <= 0, and optionally the
    gradient of the summed squared error. The result is indexed
    ``[network][group]``.
    """
    names = _input_names(frame)
    n_in = len(names)
    cols = names + ["y"] + (["group"] if groups > 1 else [])
    widths = [net.width(gradients) for net in nets]
    total = sum(widths) * groups

    def task(batches):
        acc = np.zeros(total)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            X_all = np.column_stack(
                [rb.column(i).to_numpy(zero_copy_only=False) for i in range(n_in)]
            ).astype(np.float64)
            y_all = rb.column(n_in).to_numpy(zero_copy_only=False).astype(np.float64)
            g_all = rb.column(n_in + 1).to_numpy(zero_copy_only=False) if groups > 1 else np.zeros(len(y_all), int)
            for g in range(groups):
                mask = g_all == g
                if not mask.any():
                    continue
                y = y_all[mask]
                pos = sum(widths) * g
                for net, width in zip(nets, widths):
                    X = X_all[mask][:, net.columns]
                    weights = kernel.Weights.from_flat(net.spec, net.theta)
                    zs, acts = kernel.forward(weights, X)
                    err = acts[-1][:, 0] - y
                    acc[pos] += len(y)
                    acc[pos + 1] += float(err @ err)
                    k = pos + 2
                    for z, act in zip(zs, weights.activations):
                        if act == "relu":
                            acc[k : k + z.shape[1]] += (z <= 0.0).sum(axis=0)
                            k += z.shape[1]
                    if gradients:
                        grad, _ = kernel.sse_gradient(net.spec, net.theta, X, y)
                        acc[k : k + grad.shape[0]] += grad
                    pos += width
        yield from _sums(acc)

    acc = _add_up(frame.select(*cols).mapInArrow(task, _SUMS_SCHEMA), total)
    out: list[list[NetStats]] = [[] for _ in nets]
    for g in range(groups):
        pos = sum(widths) * g
        for n, (net, width) in enumerate(zip(nets, widths)):
            block = acc[pos : pos + width]
            inactive, k = [], 2
            for layer in net.spec.layers:
                if layer.activation == "relu":
                    inactive.append(block[k : k + layer.fan_out].copy())
                    k += layer.fan_out
                else:
                    inactive.append(None)
            grad = block[k:].copy() if gradients else None
            out[n].append(NetStats(int(block[0]), float(block[1]), inactive, grad))
            pos += width
    return out
