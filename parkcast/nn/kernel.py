"""NumPy arithmetic for one task's share of training: forward, gradient, Adam.

These functions run inside ``mapInArrow`` tasks on one Arrow batch or one
mini-batch at a time; Spark decides where the rows are and merges the
small per-task results. Parameters travel as one flat float64 vector laid
out layer by layer, ``W`` row-major (``W[input][output]``) then ``b``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from parkcast.nn.network import NetSpec, Weights


#: Rows whose gradient is computed at once; larger mini-batches are added up from several such pieces.
PIECE = 2048
#: Rows whose columns are converted at once.
CONVERTED = 8192


class CategoryRows:
    """Rows whose first column is a category number, for a first layer with a row of weights per category.

    They multiply as if the category were one-hot encoded, without the zeros.
    """

    def __init__(self, X: np.ndarray, categories: int):
        self.category, self.numbers, self.categories = X[:, 0].astype(np.int64), X[:, 1:], categories

    def __matmul__(self, W: np.ndarray) -> np.ndarray:
        return W[self.category] + self.numbers @ W[self.categories :]


def forward(weights: Weights, X: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Pre-activations and activations of every layer; ``acts[0]`` is the input.

    A first layer with more rows than ``X`` has columns takes the first column as a category.
    """
    extra = weights.W[0].shape[0] - X.shape[1]
    a = CategoryRows(X, extra + 1) if extra else X
    zs, acts = [], [a]
    for W, b, act in zip(weights.W, weights.b, weights.activations):
        z = a @ W + b
        a = np.maximum(z, 0.0) if act == "relu" else z
        zs.append(z)
        acts.append(a)
    return zs, acts


def predict(weights: Weights, X: np.ndarray) -> np.ndarray:
    return forward(weights, X)[1][-1][:, 0]


class Gradient:
    """Gradient of the summed squared error of up to ``size`` rows.

    The rows come as an array of columns: the label, the ``inputs`` and ones for the
    biases, which follow each layer's weights in the flat parameters. So arithmetic
    runs along the rows and not along the few units of a layer. All arrays are made
    once, since new ones would take longer than the arithmetic.
    """

    def __init__(self, spec: NetSpec, inputs: int, size: int):
        self.spec, self.size = spec, size
        self.categories = spec.inputs - inputs + 1 if spec.inputs > inputs else 0
        self.relu = [a == "relu" for a in spec.activations]
        widths = [layer.fan_out for layer in spec.layers]
        self.acts = [np.ones((width + 1, size)) for width in widths]
        # A layer's part of the error is needed only until the layer before has its own.
        self.deltas = np.empty((2, max(widths) + 1, size))
        # The larger of two arrays is found several times faster than that of an array and a number.
        self.zeros = np.zeros(size)
        self.flat = np.empty(spec.parameter_count)
        self.ends = np.cumsum([(layer.fan_in + 1) * layer.fan_out for layer in spec.layers]).tolist()
        self.grads = self._layers(self.flat)
        self.views = (0, [])
        # An odd number of units takes far longer to multiply than one more, so the ones are computed with them.
        self.wide = {k: np.zeros((len(W) - (0 if k else self.categories), width + 1)) for k, (W, width) in enumerate(zip(self.grads, widths)) if width % 2 and width > 1}
        for W in self.wide.values():
            W[-1, -1] = 1.0

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Each layer's weights and biases in ``flat``, the biases as the last row."""
        starts = [0, *self.ends]
        return [flat[start:end].reshape(-1, layer.fan_out) for start, end, layer in zip(starts, self.ends, self.spec.layers)]

    def _room(self, n: int) -> list[tuple[np.ndarray, ...]]:
        """For each layer its outputs with and without the ones, and room for its part of the error, for ``n`` rows."""
        if self.views[0] != n:
            layers = enumerate(zip(self.acts, self.spec.layers))
            self.views = n, [
                (act[:, :n], act[:-1, :n], self.deltas[k % 2, : layer.fan_out + 1, :n])
                for k, (act, layer) in layers
            ]
        return self.views[1]

    def __call__(self, theta: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
        """Gradient over ``rows``, overwritten by the next call, and their summed squared error.

        The ReLU derivative is 1 for v > 0 and 0 otherwise.
        """
        weights, grads, own, room = self._layers(theta), self.grads, self.categories, self._room(rows.shape[1])
        zeros = self.zeros[: rows.shape[1]]
        category = rows[1].astype(np.int64) if own else None
        first = into = rows[2 if own else 1 :]
        for k, (W, (act, out, _)) in enumerate(zip(weights, room)):
            used = W if k else W[own:]
            if k in self.wide:
                self.wide[k][:, :-1] = used
                np.matmul(self.wide[k].T, into, out=act)
            else:
                np.matmul(used.T, into, out=out)
            if own and not k:
                out += W[category].T
            if self.relu[k]:
                np.maximum(out, zeros, out=out)
            into = act
        delta = room[-1][2][:-1]
        error = out[0] - rows[0]
        np.multiply(error, 2.0, out=delta[0])
        for k in range(len(weights) - 1, -1, -1):
            if self.relu[k]:
                # The layer's outputs have served their purpose and make room for its slopes.
                slopes = room[k][1]
                np.copyto(slopes, slopes > 0.0)
                delta *= slopes
            np.matmul(room[k - 1][0] if k else first, delta.T, out=grads[k] if k else grads[k][own:])
            if k:
                # For a single unit every sum has one term, and the plain product is ten times faster.
                multiply = np.matmul if len(delta) > 1 else np.multiply
                delta = multiply(weights[k], delta, out=room[k - 1][2])[:-1]
        if own:
            for unit, values in enumerate(delta):
                grads[0][:own, unit] = np.bincount(category, values, own)
        return self.flat, float(error @ error)


def sse_gradient(spec: NetSpec, theta: np.ndarray, X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient of the summed squared error over the rows, and that sum.

    Dividing both by the row count gives the mean squared error and its
    gradient; keeping sums lets tasks add their parts exactly.
    """
    return Gradient(spec, X.shape[1], len(y))(theta, np.stack([y, *X.T, np.ones(len(y))]))


class AdamState:
    """Adam moments and step counter (Kingma and Ba, 2015) with bias correction."""

    def __init__(
        self,
        size: int,
        rate: float = 0.001,
        beta1: float = 0.9,
        beta2: float = 0.999,
        epsilon: float = 1e-8,
        m: np.ndarray | None = None,
        v: np.ndarray | None = None,
        t: int = 0,
    ):
        self.rate, self.beta1, self.beta2, self.epsilon = rate, beta1, beta2, epsilon
        self.m = np.zeros(size) if m is None else np.array(m, dtype=np.float64)
        self.v = np.zeros(size) if v is None else np.array(v, dtype=np.float64)
        self.t = int(t)
        self._room = np.empty((2, size))

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """New parameters; the moments are changed in place, which saves time on many parameters."""
        self.t += 1
        a, b = self._room
        self.m *= self.beta1
        self.m += np.multiply(grad, 1.0 - self.beta1, out=a)
        self.v *= self.beta2
        np.multiply(grad, 1.0 - self.beta2, out=a)
        self.v += np.multiply(a, grad, out=a)
        np.divide(self.v, 1.0 - self.beta2**self.t, out=a)
        np.sqrt(a, out=a)
        a += self.epsilon
        np.divide(self.m, 1.0 - self.beta1**self.t, out=b)
        b *= self.rate
        b /= a
        return theta - b


def local_adam_pass(
    gradient: Gradient,
    theta: np.ndarray,
    adam: AdamState,
    blocks: Iterable[Sequence[np.ndarray]],
    batch_size: int,
    shift: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, int, float]:
    """Mini-batch Adam over a stream of blocks, each given as its columns, in stream order.

    Rows are cut into consecutive mini-batches of ``batch_size`` across block
    boundaries (the last one may be shorter). Each step uses the mean squared
    error of its mini-batch. Columns are shifted and scaled first. Returns the
    new parameters, rows seen and the summed squared error.
    """
    count = len(shift)
    # Columns are converted for many rows at once, which small mini-batches would make slow.
    room = np.ones((count + 1, max(CONVERTED, gradient.size)))
    order = [count - 1, *range(count - 1)]
    low, unit = shift[order, None], scale[order, None]
    rows, loss, pieces, batch = 0, 0.0, None, 0

    def step() -> None:
        nonlocal theta, rows, pieces, batch
        pieces /= batch
        theta = adam.step(theta, pieces)
        rows, pieces, batch = rows + batch, None, 0

    def learn(start: int, end: int, last: bool) -> int:
        """Take the steps that the converted rows are enough for; returns where the others begin."""
        nonlocal loss, pieces, batch
        while start < end:
            n = min(gradient.size, batch_size - batch)
            if start + n > end:
                if not last:
                    break
                n = end - start
            grad, sse = gradient(theta, room[:, start : start + n])
            start, loss, batch = start + n, loss + sse, batch + n
            pieces = grad if n == batch_size else grad.copy() if pieces is None else pieces + grad
            if batch == batch_size:
                step()
        return start

    filled = 0
    for columns in blocks:
        start, end = 0, len(columns[-1])
        while start < end:
            n = min(end - start, room.shape[1] - filled)
            new = room[:-1, filled : filled + n]
            for to, column in zip(new, order):
                to[:] = columns[column][start : start + n]
            new -= low
            new /= unit
            start, filled = start + n, filled + n
            if filled == room.shape[1]:
                done = learn(0, filled, last=False)
                filled -= done
                room[:-1, :filled] = room[:-1, done:].copy()
    learn(0, filled, last=True)
    if batch:
        step()
    return theta, rows, loss
