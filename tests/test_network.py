"""Forward pass, gradient and Adam on a network with known answers, and on the tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkcast.functions.network import with_prediction
from parkcast.nn import kernel, training
from parkcast.nn.estimator import MLPRegressionModel
from parkcast.nn.network import InvalidWeightsError, NetSpec, Weights, glorot_uniform
from parkcast.plans import networks
from tests.support import data_root

SPEC = NetSpec.dense("small", [2, 2, 1])
KNOWN = Weights(
    [np.array([[1.0, -1.0], [0.5, 2.0]]), np.array([[2.0], [-1.0]])],
    [np.array([0.25, -0.5]), np.array([0.5])],
    ["relu", "linear"],
)
ROWS = [(1.0, 2.0, 3.0), (2.0, 0.0, 4.0), (0.0, 2.0, 1.0), (-2.0, -1.0, 0.0)]
X = np.array([r[:2] for r in ROWS])
Y = np.array([r[2] for r in ROWS])


def test_known_predictions_and_loss():
    assert kernel.predict(KNOWN, X).tolist() == [2.5, 5.0, -0.5, 0.5]
    grad, sse = kernel.sse_gradient(SPEC, KNOWN.flat(), X, Y)
    assert sse / len(Y) == pytest.approx(0.9375)
    g = Weights.from_flat(SPEC, grad / len(Y))
    np.testing.assert_allclose(g.W[0], [[1.5, 0.25], [-4.0, 2.0]])
    np.testing.assert_allclose(g.b[0], [-1.0, 1.0])
    np.testing.assert_allclose(g.W[1], [[-0.375], [-3.25]])
    np.testing.assert_allclose(g.b[1], [-0.25])


def test_one_adam_step_matches_known_weights():
    adam = kernel.AdamState(SPEC.parameter_count)
    grad, _ = kernel.sse_gradient(SPEC, KNOWN.flat(), X, Y)
    stepped = Weights.from_flat(SPEC, adam.step(KNOWN.flat(), grad / len(Y)))
    np.testing.assert_allclose(stepped.W[0], [[0.999, -1.001], [0.501, 1.999]], atol=1e-9)
    np.testing.assert_allclose(stepped.b[1], [0.501], atol=1e-9)
    after = np.mean((kernel.predict(stepped, X) - Y) ** 2)
    assert after == pytest.approx(0.923977, abs=1e-6)


def test_gradient_matches_central_differences():
    rng = np.random.default_rng(3)
    spec = NetSpec.dense("deep", [3, 4, 4, 1])
    theta = glorot_uniform(spec, 5).flat() + rng.normal(0, 0.1, spec.parameter_count)
    Xr, yr = rng.normal(size=(50, 3)), rng.normal(size=50)
    grad, _ = kernel.sse_gradient(spec, theta, Xr, yr)
    h = 1e-6
    for k in range(spec.parameter_count):
        up, down = theta.copy(), theta.copy()
        up[k] += h
        down[k] -= h
        fd = (kernel.sse_gradient(spec, up, Xr, yr)[1] - kernel.sse_gradient(spec, down, Xr, yr)[1]) / (2 * h)
        assert grad[k] == pytest.approx(fd, rel=1e-4, abs=1e-5)


def test_spark_scoring_and_gradient_pass_match_the_kernel(spark):
    df = spark.createDataFrame(ROWS, "x0 double, x1 double, y double").repartition(3)
    scored = with_prediction(df, ["x0", "x1"], KNOWN).orderBy("y").collect()
    assert [r.prediction for r in scored] == [0.5, -0.5, 2.5, 5.0]
    grad, sse, rows = training.gradient_pass(df, SPEC, KNOWN.flat())
    assert rows == 4 and sse == pytest.approx(3.75)
    np.testing.assert_allclose(grad / 4, kernel.sse_gradient(SPEC, KNOWN.flat(), X, Y)[0] / 4)


def test_null_input_gives_null_prediction(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, 2.0)], "x0 double, x1 double")
    out = {r.x1: r.prediction for r in with_prediction(df, ["x0", "x1"], KNOWN).collect()}
    assert out[1.0] is None and out[2.0] == 2.5


def test_saved_model_predicts_identically(spark, tmp_path):
    weights = glorot_uniform(NetSpec.dense("n", [2, 3, 1]), 11)
    model = MLPRegressionModel.from_weights(weights, ["x0", "x1"])
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    loaded = MLPRegressionModel.load(path)
    assert loaded.getInputCols() == ["x0", "x1"]
    for a, b in zip(loaded.network().W + loaded.network().b, weights.W + weights.b):
        assert np.array_equal(a, b)


def test_shared_pass_gradient_equals_single_network_gradient(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cat = networks.catalog(spark, folder)
    rows = networks._training_rows(spark, folder).cache()
    spec, weights = cat.weights("b_start")
    single, _, n = training.gradient_pass(networks._frame_for(rows, networks.RAW_FEATURES), spec, weights.flat())
    shared = training.evaluation_pass(
        networks._all_inputs_frame(rows), networks._nets_to_evaluate(cat, ["b_start"]), gradients=True
    )[0][0]
    assert shared.rows == n
    np.testing.assert_allclose(shared.grad, single, rtol=1e-9, atol=1e-6)


def test_full_batch_gradient_matches_collected_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = networks.full_batch_gradient(spark, folder).filter(F.col("weight_set") == "c_start").collect()
    spec, weights = networks.start_weights(spark, folder, "c_start")
    local = networks._training_rows(spark, folder).select("processing_time", "carpark_id", "label").collect()
    Xl = np.array([[r.processing_time, r.carpark_id] for r in local], dtype=float)
    yl = np.array([r.label for r in local])
    grad = Weights.from_flat(spec, kernel.sse_gradient(spec, weights.flat(), Xl, yl)[0] / len(yl))
    for r in got:
        expected = (grad.W if r.kind == "W" else grad.b)[r.layer - 1]
        value = expected[r.i, r.j] if r.kind == "W" else expected[r.j]
        assert r.gradient == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_invalid_weight_sets_are_refused(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cat = networks.catalog(spark, folder)
    for bad in ("c_from_b", "a_bad_width"):
        with pytest.raises(InvalidWeightsError, match=bad):
            cat.weights(bad)
    with pytest.raises(InvalidWeightsError):
        networks.fit_from_start_weights(spark, folder, weight_set="c_from_b")
    report = {r.weight_set: r.reason for r in networks.start_weight_validation(spark, folder).collect()}
    assert report["c_from_b"] == "layer_count" and report["a_bad_width"] == "shape"
    assert sorted(k for k, v in report.items() if v is None) == cat.valid_sets()


def test_pipeline_with_calendar_stage_round_trips(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from parkcast.plans.networks import calendar_pipeline

    weights = glorot_uniform(NetSpec.dense("A", [9, 9, 1]), 4)
    pipeline = calendar_pipeline(weights)
    path = str(tmp_path / "pipeline")
    pipeline.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    # Made-up requests: a car park and a time, one with the time missing.
    rows = spark.createDataFrame([(1, 1000, 1596240000), (2, 1001, None)], "id long, carpark_id int, processing_time long")
    before = {r.id: r.prediction for r in pipeline.transform(rows).collect()}
    after = {r.id: r.prediction for r in loaded.transform(rows).collect()}
    assert before == after and after[2] is None and after[1] is not None


def _collected(spark, folder, train_only):
    rows = networks._training_rows(spark, folder) if train_only else networks._clean_model_rows(spark, folder)
    got = rows.select(*networks.ALL_FEATURES, "label").collect()
    X = np.array([[r[c] for c in networks.ALL_FEATURES] for r in got], dtype=float)
    return X, np.array([r.label for r in got])


def test_two_full_batch_adam_steps_match_local_steps(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {(r.weight_set, r.layer, r.kind, r.i, r.j): r.value for r in networks.adam_full_batch_steps(spark, folder).collect()}
    X_all, y = _collected(spark, folder, train_only=True)
    cat = networks.catalog(spark, folder)
    for ws in cat.valid_sets():
        spec, weights = cat.weights(ws)
        X = X_all[:, [networks.ALL_FEATURES.index(c) for c in networks.network_inputs(spec)]]
        theta, adam = weights.flat(), kernel.AdamState(spec.parameter_count)
        for _ in range(2):
            grad, _ = kernel.sse_gradient(spec, theta, X, y)
            theta = adam.step(theta, grad / len(y))
        expected = Weights.from_flat(spec, theta)
        for layer in range(1, len(spec.layers) + 1):
            W, b = expected.W[layer - 1], expected.b[layer - 1]
            for i in range(W.shape[0]):
                for j in range(W.shape[1]):
                    assert got[(ws, layer, "W", i, j)] == pytest.approx(W[i, j], rel=1e-9, abs=1e-12)
            for j in range(b.shape[0]):
                assert got[(ws, layer, "b", 0, j)] == pytest.approx(b[j], rel=1e-9, abs=1e-12)


def test_dead_unit_counts_match_local_forward_pass(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {(r.weight_set, r.layer, r.j): (r.rows, r.inactive) for r in networks.relu_dead_units(spark, folder).collect()}
    X_all, y = _collected(spark, folder, train_only=False)
    cat = networks.catalog(spark, folder)
    expected_keys = set()
    for ws in cat.valid_sets():
        spec, weights = cat.weights(ws)
        X = X_all[:, [networks.ALL_FEATURES.index(c) for c in networks.network_inputs(spec)]]
        zs, _ = kernel.forward(weights, X)
        for layer, (z, act) in enumerate(zip(zs, weights.activations), start=1):
            if act != "relu":
                continue
            for j in range(z.shape[1]):
                expected_keys.add((ws, layer, j))
                assert got[(ws, layer, j)] == (len(y), int((z[:, j] <= 0).sum()))
    assert set(got) == expected_keys
