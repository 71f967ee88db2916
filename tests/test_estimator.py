"""Training: repeatable, resumable, and able to learn a known function."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkcast.nn import estimator, kernel, training
from parkcast.nn.estimator import MLPRegressor
from parkcast.nn.network import InvalidWeightsError, NetSpec, glorot_uniform


@pytest.fixture(scope="module")
def learnable(spark):
    # Made-up rows: the label is a known piecewise-linear function of two inputs.
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 24, size=(6000, 2))
    y = 80 - 4 * np.abs(x[:, 0] - 13) + 2 * x[:, 1]
    rows = [(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "reading_id long, x0 double, x1 double, label double").repartition(4).cache()


def _regressor(**kw):
    base = dict(
        inputCols=["x0", "x1"],
        layers=NetSpec.dense("B", [2, 8, 8, 1]).to_json(),
        maxEpoch=20,
        batchSize=256,
        stepSize=0.01,
        seed=3,
        standardize=True,
        scaleLabel=True,
        keyCol="reading_id",
        rowsPerShard=1500,
    )
    base.update(kw)
    return MLPRegressor(**base)


def _params(model):
    w = model.network()
    return np.concatenate([a.ravel() for a in w.W + w.b])


def test_learns_a_known_function(learnable):
    model = _regressor().fit(learnable)
    scored = model.transform(learnable)
    mse = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).first()[0]
    variance = learnable.agg(F.var_pop("label")).first()[0]
    assert mse < 0.2 * variance
    losses = [loss for _, _, loss in model.history()]
    assert losses[-1] < losses[0]


def test_same_seed_same_fit(learnable):
    a = _params(_regressor(maxEpoch=3).fit(learnable))
    b = _params(_regressor(maxEpoch=3).fit(learnable))
    assert np.array_equal(a, b)


def test_resume_continues_exactly(learnable, tmp_path):
    full = _params(_regressor(maxEpoch=6).fit(learnable))
    path = str(tmp_path / "state")
    _regressor(maxEpoch=3, checkpointPath=path).fit(learnable)
    resumed = _regressor(maxEpoch=6, checkpointPath=path).fit(learnable)
    assert [e for e, _, _ in resumed.history()] == list(range(1, 7))
    np.testing.assert_allclose(_params(resumed), full, rtol=1e-12, atol=1e-12)


def test_start_weights_are_kept_and_shape_checked(learnable):
    spec = NetSpec.dense("B", [2, 8, 8, 1])
    start = glorot_uniform(spec, 99)
    model = _regressor(initialWeights=start.to_json(), maxEpoch=0).fit(learnable)
    np.testing.assert_allclose(_params(model), np.concatenate([a.ravel() for a in start.W + start.b]), rtol=1e-9, atol=1e-12)
    wrong = glorot_uniform(NetSpec.dense("B", [2, 7, 8, 1]), 1)
    with pytest.raises(InvalidWeightsError):
        _regressor(initialWeights=wrong.to_json()).fit(learnable)


def test_relu_output_never_negative(learnable):
    model = _regressor(layers=NetSpec.dense("C", [2, 2, 1], output="relu").to_json(), maxEpoch=2).fit(learnable)
    assert model.transform(learnable).agg(F.min("prediction")).first()[0] >= 0.0


def test_single_shard_epochs_in_one_job_match_one_job_per_epoch(learnable, tmp_path):
    fused = _regressor(rowsPerShard=10_000, maxEpoch=4).fit(learnable)
    stepwise = _regressor(rowsPerShard=10_000, maxEpoch=4, checkpointPath=str(tmp_path / "state")).fit(learnable)
    assert np.array_equal(_params(fused), _params(stepwise))
    assert fused.history() == stepwise.history()


def test_shards_follow_the_rows_and_not_the_cluster(spark, learnable):
    # 6,000 rows make four shards, however many partitions and cores there are.
    got = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", partitions)
        got.append(_regressor(maxEpoch=4).fit(learnable.repartition(int(partitions))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    np.testing.assert_allclose(_params(got[0]), _params(got[1]), rtol=1e-9)
    one = _params(_regressor(maxEpoch=4, rowsPerShard=6000).fit(learnable))
    assert not np.allclose(one, _params(got[0]))


def test_sums_of_many_tasks_add_up_in_levels(spark, monkeypatch):
    monkeypatch.setattr(training, "FAN_IN", 3)
    data = spark.range(0, 400, 1, 25).selectExpr("double(id % 7) as x0", "double(id) as y")
    spec = NetSpec.dense("one", [1, 1])
    grad, sse, rows = training.gradient_pass(data, spec, np.array([1.0, 0.0]))
    x = np.arange(400) % 7
    assert rows == 400 and np.isclose(sse, ((x - np.arange(400)) ** 2).sum()) and np.isclose(grad[1], 2 * (x - np.arange(400)).sum())


@pytest.mark.parametrize(
    "change, named",
    [
        (dict(layers=NetSpec.dense("B", [2, 4, 1]).to_json()), "layers"),
        (dict(inputCols=["x1", "x0"]), "inputCols"),
        (dict(seed=4), "seed"),
        (dict(labelCol="x0"), "labelCol"),
        ("other labels", "means"),
        ("fewer rows", "rows"),
    ],
)
def test_a_state_of_another_fit_is_refused(learnable, tmp_path, change, named):
    path = str(tmp_path / "state")
    _regressor(maxEpoch=1, checkpointPath=path).fit(learnable)
    rows = {"other labels": learnable.withColumn("label", F.col("label") + 1), "fewer rows": learnable.limit(5000)}
    settings = change if isinstance(change, dict) else {}
    with pytest.raises(ValueError, match=named):
        _regressor(maxEpoch=2, checkpointPath=path, **settings).fit(rows.get(change, learnable) if isinstance(change, str) else learnable)


def test_tasks_take_several_shards_in_turn(spark, learnable):
    shards = spark.conf.get("spark.sql.shuffle.partitions")
    expected = _params(_regressor(maxEpoch=3, rowsPerShard=500).fit(learnable))
    try:
        for tasks in ("3", "1"):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found = _params(_regressor(maxEpoch=3, rowsPerShard=500).fit(learnable))
            np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shards)


def test_several_parameter_maps_share_the_packed_rows(learnable, monkeypatch):
    packed = []
    pack = training.pack_blocks
    monkeypatch.setattr(training, "pack_blocks", lambda rows: packed.append(rows) or pack(rows))
    regressor = _regressor(maxEpoch=3)
    maps = [{regressor.stepSize: rate, regressor.batchSize: size} for rate in (0.01, 0.001) for size in (128, 256)]
    models = regressor.fit(learnable, maps)
    assert len(packed) == 1 and len({tuple(_params(m)) for m in models}) == 4
    alone = _regressor(maxEpoch=3, stepSize=0.001, batchSize=128).fit(learnable)
    assert np.array_equal(_params(models[2]), _params(alone))


def test_category_gradient_is_that_of_one_hot_inputs():
    rng = np.random.default_rng(2)
    spec = NetSpec.dense("", [7, 4, 1])
    theta = glorot_uniform(spec, 1).flat()
    category, numbers, y = rng.integers(0, 5, 30), rng.normal(size=(30, 2)), rng.normal(size=30)
    short = kernel.sse_gradient(spec, theta, np.column_stack([category, numbers]), y)
    whole = kernel.sse_gradient(spec, theta, np.column_stack([np.eye(5)[category], numbers]), y)
    np.testing.assert_allclose(short[0], whole[0])
    assert short[1] == pytest.approx(whole[1])


def test_categories_are_told_apart(spark):
    # Made-up rows: each category has a level and a slope of its own, unrelated to its number.
    rng = np.random.default_rng(5)
    level, slope = rng.uniform(0, 500, 40), rng.uniform(-20, 20, 40)
    rows = [(i, int(c), float(x), float(level[c] + slope[c] * x)) for i, (c, x) in enumerate(zip(rng.integers(0, 40, 4000), rng.uniform(0, 9, 4000)))]
    table = spark.createDataFrame(rows, "reading_id long, x0 int, x1 double, label double")
    start = _regressor(categories=42, maxEpoch=0).fit(table)
    apart = F.avg(F.pow(F.col("prediction") - F.col("label"), 2))
    means = table.groupBy("x0").agg(F.avg("label").alias("prediction"))
    by_mean = table.join(means, "x0").agg(apart).first()[0]
    assert start.transform(table).agg(apart).first()[0] < 1.5 * by_mean
    model = _regressor(categories=42, maxEpoch=40).fit(table)
    assert model.transform(table).agg(apart).first()[0] < 0.5 * by_mean
    unseen = model.transform(spark.createDataFrame([(41, 3.0)], "x0 int, x1 double")).first().prediction
    assert level.min() - 200 < unseen < level.max() + 200


def test_batches_larger_than_a_piece_take_one_step_on_their_mean_gradient():
    rng = np.random.default_rng(4)
    spec, rows = NetSpec.dense("", [3, 4, 1]), kernel.PIECE * 2 + 900
    theta, columns = glorot_uniform(spec, 1).flat(), list(rng.normal(size=(4, rows)))
    blocks = [[c[:3000] for c in columns], [c[3000:] for c in columns]]
    adam, alone = kernel.AdamState(len(theta)), kernel.AdamState(len(theta))
    gradient, batch = kernel.Gradient(spec, 3, kernel.PIECE), kernel.PIECE * 2 + 100
    found, seen, _ = kernel.local_adam_pass(gradient, theta, adam, blocks, batch, np.full(4, 0.5), np.full(4, 2.0))
    X, expected = (np.column_stack(columns) - 0.5) / 2, theta
    for part in (X[:batch], X[batch:]):
        expected = alone.step(expected, kernel.sse_gradient(spec, expected, part[:, :3], part[:, 3])[0] / len(part))
    assert seen == rows and adam.t == 2
    np.testing.assert_allclose(found, expected, rtol=1e-9)


def test_columns_are_converted_for_many_small_batches_at_once():
    class Column(list):
        read = 0

        def __getitem__(self, rows):
            Column.read += 1
            return np.array(super().__getitem__(rows))

    spec, rng = NetSpec.dense("", [3, 4, 1]), np.random.default_rng(6)
    theta, values = glorot_uniform(spec, 1).flat(), rng.normal(size=(4, 10_000))
    blocks = [[Column(c[a : a + 5000]) for c in values] for a in (0, 5000)]
    adam, alone = kernel.AdamState(len(theta)), kernel.AdamState(len(theta))
    found, seen, _ = kernel.local_adam_pass(kernel.Gradient(spec, 3, 60), theta, adam, blocks, 60, np.zeros(4), np.ones(4))
    for a in range(0, 10_000, 60):
        part = values[:, a : a + 60]
        theta = alone.step(theta, kernel.sse_gradient(spec, theta, part[:3].T, part[3])[0] / part.shape[1])
    assert seen == 10_000 and adam.t == 167 and Column.read <= 4 * 4
    np.testing.assert_allclose(found, theta, rtol=1e-9)


def test_one_number_sorts_rows_by_shard_and_order(spark):
    for shards in (1, 7, 4000):
        rows = spark.range(20_000).select(F.xxhash64("id").alias("order")).withColumn("shard", F.pmod("order", F.lit(shards)))
        table = rows.withColumn("place", training.place(F.col("shard"), F.col("order"), shards)).toPandas()
        assert table["place"].is_unique and table["place"].min() >= 0
        assert table.sort_values("place").index.equals(table.sort_values(["shard", "order"]).index)


def test_packed_rows_take_the_bytes_their_values_need(spark):
    columns = ["double(id % 60) as x0", "double(2000 + id % 30) as x1", "double(1700000000 + id) as x2", "id / 7 as y", "id % 2 as shard"]
    packed = training.pack_blocks(spark.range(0, 5000, 1, 1).selectExpr(*columns).sort("shard")).toArrow()
    assert sum(map(len, packed["block"].to_pylist())) < 5000 * 16
    blocks = [c for _, c in training._unpack(packed.to_batches())]
    ids = np.concatenate([c[2] for c in blocks]).astype(np.float64) - 1_700_000_000
    assert sorted(ids) == list(range(5000))
    assert np.array_equal(np.concatenate([c[3] for c in blocks]), ids / 7)


def test_long_vectors_are_added_up_before_they_reach_the_driver(spark, monkeypatch):
    rows = spark.range(0, 5000, 1, 25).selectExpr("double(id * 6) as x0", "double(id) as y", "0L as shard")
    sent, to_arrow = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda self: sent.append(to_arrow(self)) or sent[-1])
    counts, labels = training.category_totals(training.pack_blocks(rows), 25, 30_000)
    assert np.array_equal(np.flatnonzero(counts), np.arange(5000) * 6) and np.array_equal(labels[::6], np.arange(5000))
    assert sum(len(x) for table in sent for x in table["sums"].to_pylist()) == 60_000


def test_equal_places_are_settled_by_order_and_values(spark):
    # Made-up rows: four to a place, across the borders of small batches.
    rows = spark.range(0, 40, 1, 1).selectExpr(
        "double(id * 7 % 4) AS x0", "double(id % 3) AS y", "0L AS shard", "id div 4 AS place", "id div 2 * 5 % 7 AS _order"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        blocks = training.pack_blocks(rows).toArrow().to_batches()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    packed = np.concatenate([np.stack(columns, axis=1) for _, columns in training._unpack(blocks)])
    expected = [[r.x0, r.y] for r in sorted(rows.collect(), key=lambda r: (r.place, r._order, r.x0, r.y))]
    assert packed.tolist() == expected


def test_tasks_of_an_epoch_take_several_shards(spark):
    cores = spark.sparkContext.defaultParallelism
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100 * cores)
    try:
        assert [estimator._tasks_for(spark, shards) for shards in (1, 2 * cores, 50 * cores, 200 * cores)] == [1, 2 * cores, 3 * cores, 10 * cores]
        spark.conf.set("spark.sql.shuffle.partitions", 2)
        assert estimator._tasks_for(spark, 50 * cores) == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
