"""The forward pass of a dense network as an Arrow-batched column function.

Only the network's input columns travel to Python, in Arrow batches of
``spark.sql.execution.arrow.maxRecordsPerBatch`` rows; NumPy computes the
whole batch with one matrix product per layer and the prediction comes
back as a column beside the untouched rest of the row.

Spelling the network out as built-in arithmetic Column expressions was
measured first: past two fused layers the generated code is too large for
the JIT compiler, and on 600,000 rows the nine-input network took 4.4 s that
way against 0.5 s in Arrow batches (the two-input network 0.9 s against
0.5 s), so every network is scored this way.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.nn import kernel
from parkcast.nn.network import Weights


def prediction(input_cols: Sequence[str], weights: Weights) -> Column:
    """Column with the network output for ``input_cols``; null when any input is null."""

    @F.pandas_udf(T.DoubleType())
    def forward(*inputs: pd.Series) -> pd.Series:
        X = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in inputs])
        missing = np.isnan(X).any(axis=1)
        out = kernel.predict(weights, np.where(missing[:, None], 0.0, X))
        out[missing] = np.nan
        # NaN becomes null on the way back to Spark.
        return pd.Series(out)

    return forward(*[F.col(c).cast("double") for c in input_cols])


def with_prediction(
    df: DataFrame, input_cols: Sequence[str], weights: Weights, prediction_col: str = "prediction"
) -> DataFrame:
    """Append the network output as ``prediction_col``; it is null when any input is null."""
    return df.withColumn(prediction_col, prediction(input_cols, weights))


def with_predictions(
    df: DataFrame, input_cols: Sequence[str], networks: dict[str, Weights], prefix: str = "prediction_"
) -> DataFrame:
    """Append one output column per named network, all computed in one pass over the inputs.

    The networks share their inputs, so the input columns travel to Python
    once and every network runs on the same Arrow batch.
    """
    names = list(networks)
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])

    @F.pandas_udf(schema)
    def forward(*inputs: pd.Series) -> pd.DataFrame:
        X = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in inputs])
        missing = np.isnan(X).any(axis=1)
        X = np.where(missing[:, None], 0.0, X)
        out = {}
        for n in names:
            values = kernel.predict(networks[n], X)
            values[missing] = np.nan
            out[n] = values
        return pd.DataFrame(out)

    packed = "__predictions"
    scored = df.withColumn(packed, forward(*[F.col(c).cast("double") for c in input_cols]))
    return scored.select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col(packed)[n].alias(f"{prefix}{n}") for n in names]
    )
