"""The training jobs meet their own bars on a small table."""

import math
import os

import pytest
from pyspark.sql import functions as F

from parkcast.nn import training
from parkcast.nn.estimator import MLPRegressionModel
from parkcast.plans import networks
from tests.support import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_holdout_network_beats_the_mean(spark, folder):
    rows = {r.model: r for r in networks.holdout_evaluation(spark, folder).collect()}
    assert set(rows) == {"network", "mean", "profile"}
    assert rows["network"].test_rows == rows["mean"].test_rows == rows["profile"].test_rows
    assert rows["network"].test_mse < rows["mean"].test_mse


def test_per_carpark_errors_roll_up_to_the_overall_error(spark, folder):
    rows = networks.per_carpark_error_report(spark, folder).collect()
    total = sum(r.test_rows for r in rows)
    weighted = sum(r.test_rows * r.test_mse for r in rows) / total
    split = networks._clean_model_rows(spark, folder).filter(networks.is_test("reading_id"))
    assert total == split.count()
    assert all(math.isfinite(r.test_mse) for r in rows)
    # A seeded fit repeats exactly, so the hold-out job trains the same network.
    overall = {r.model: r.test_mse for r in networks.holdout_evaluation(spark, folder).collect()}["network"]
    assert weighted == pytest.approx(overall, rel=1e-9)


def test_fit_any_shape_outputs_every_parameter(spark, folder):
    for net, count in (("C", 9), ("E", 21)):
        params = networks.mlp_fit_any_shape(spark, folder, net=net, epochs=3).collect()
        assert len(params) == count
        assert all(math.isfinite(p.value) for p in params)


def test_loss_curve_falls(spark, folder):
    curve = networks.training_loss_curve(spark, folder).orderBy("epoch").collect()
    assert [r.epoch for r in curve] == list(range(1, 51))
    assert len({r.rows for r in curve}) == 1
    assert all(r.loss > 0 and math.isfinite(r.loss) for r in curve)
    assert curve[-1].loss < curve[0].loss


def test_warm_start_does_not_get_worse(spark, folder):
    rows = {r.version: r for r in networks.warm_start_retrain(spark, folder).collect()}
    assert rows["retrained"].new_rows == rows["base"].new_rows > 0
    assert rows["retrained"].new_mse <= rows["base"].new_mse


def test_two_input_comparison(spark, folder):
    rows = {r.net: r for r in networks.two_input_net_comparison(spark, folder).collect()}
    assert {n: r.parameters for n, r in rows.items()} == {"B": 87, "C": 9, "D": 15, "E": 21}
    assert all(math.isfinite(r.test_mse) for r in rows.values())


def test_resumed_run_continues_the_first(spark, folder):
    curve = networks.training_resume_after_stop(spark, folder, stop_after=3, epochs=6).orderBy("epoch").collect()
    assert [(r.epoch, r.run) for r in curve] == [(e, "first" if e <= 3 else "resumed") for e in range(1, 7)]


def test_calendar_model_beats_the_mean(spark):
    scored = networks.occupancy_calendar_model(spark, os.path.join(data_root(), "sf0.01"))
    y, missed = F.col("slot_occupancy"), F.pow(F.col("prediction") - F.col("slot_occupancy"), 2)
    row = scored.filter("is_test").agg(F.avg(missed).alias("mse"), F.var_pop(y).alias("variance")).first()
    assert 0 < row.mse < row.variance


def test_raw_model_is_no_worse_than_the_mean(spark, tmp_path):
    folder, path = os.path.join(data_root(), "sf0.01"), str(tmp_path / "model")
    networks.occupancy_raw_model(spark, folder, path)
    scored = MLPRegressionModel.load(path).transform(networks._clean_model_rows(spark, folder))
    row = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"), F.var_pop("label").alias("variance")).first()
    assert row.mse <= 1.01 * row.variance


def test_reloaded_models_predict_the_same(spark, folder):
    rows = {r.weight_set: r for r in networks.model_save_reload_roundtrip(spark, folder).collect()}
    assert {"b_start", "c_start", "d_start", "e_start"} <= set(rows)
    assert all(r.rows_scored > 0 and r.max_abs_diff == 0.0 for r in rows.values())


def test_raw_model_scores_every_request(spark, folder):
    scored = networks.occupancy_raw_model(spark, folder)
    requests = networks.distinct_requests(spark, folder)
    assert scored.count() == requests.count()
    missing = requests.filter(F.col("processing_time").isNull() | F.col("carpark_id").isNull()).count()
    assert scored.filter(F.col("prediction").isNull()).count() == missing


@pytest.mark.parametrize("weight_set", ["a_start", "d_start"])
def test_fit_from_start_weights_never_ends_above_the_start_loss(spark, folder, weight_set):
    import numpy as np

    from parkcast.functions.network import with_prediction
    from parkcast.nn.network import Weights

    spec, start = networks.start_weights(spark, folder, weight_set)
    fitted = Weights.from_flat(spec, np.zeros(spec.parameter_count))
    for p in networks.fit_from_start_weights(spark, folder, weight_set=weight_set).collect():
        target = fitted.W[p.layer - 1] if p.kind == "W" else fitted.b[p.layer - 1]
        if p.kind == "W":
            target[p.i, p.j] = p.value
        else:
            target[p.j] = p.value
    rows = networks._clean_model_rows(spark, folder)
    inputs = networks.network_inputs(spec)

    def mse(weights):
        scored = with_prediction(rows, inputs, weights)
        return scored.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).first()[0]

    assert mse(fitted) <= mse(start)


def test_holdout_fit_records_split_counts(spark, folder, tmp_path):
    path = str(tmp_path / "counts")
    params = networks.occupancy_holdout_fit(spark, folder, counts_path=path).collect()
    assert len(params) == 9 and all(math.isfinite(p.value) for p in params)
    counts = {r.split: r.rows for r in spark.read.parquet(path).collect()}
    clean = networks._clean_model_rows(spark, folder)
    assert counts["train"] + counts["test"] == clean.count()
    assert counts["test"] == clean.filter(networks.is_test("reading_id")).count()


def test_compared_networks_share_the_packed_rows(spark, folder, monkeypatch):
    packed, pack = [], training.pack_blocks
    monkeypatch.setattr(training, "pack_blocks", lambda rows: packed.append(rows) or pack(rows))
    assert networks.two_input_net_comparison(spark, folder).count() == 4
    assert len(packed) == 1
