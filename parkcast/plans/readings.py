"""Jobs and reports over the raw occupancy readings.

Every job starts from the declared-schema scan of ``observations`` and
collapses repeated deliveries by ``reading_id`` before it counts anything,
because a repeat is a copy of a reading, not a new one. Aggregations are
keyed by car park or day and rely on Spark's map-side partial aggregation,
so car park 1000, which holds about a tenth of all rows, never becomes one
hot task.

Each job has a DuckDB statement beside it (``*_SQL``) that states the same
result over the same Parquet tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.functions.quality import (
    EARLIEST_VALID_EPOCH,
    is_clean,
    occupancy_ok,
    received_epoch,
    rejection_reason,
    time_in_range,
)
from parkcast.functions.split import is_test
from parkcast.operators.dedupe import distinct_by_key, with_delivery_count
from parkcast.session import scratch_path
from parkcast.sources import tables

# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading_id: repeated deliveries collapsed."""
    return distinct_by_key(tables.observations(spark, tables_dir), "reading_id")


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that pass every sanity check, once per reading_id.

    Repeats are exact copies, so checking before collapsing them keeps the
    same readings while the checks reach the Parquet scan and fewer rows
    are shuffled.
    """
    return distinct_by_key(tables.observations(spark, tables_dir).filter(is_clean()), "reading_id")


def with_split(df: DataFrame, key: str = "reading_id", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return df.withColumn("is_test", is_test(key, test_share, seed))


# DuckDB building blocks for the DuckDB statements.
DISTINCT_OBS_CTE = "obs AS (SELECT DISTINCT ON (reading_id) * FROM observations)"
CLEAN_PREDICATE = (
    "carpark_id IS NOT NULL AND processing_time IS NOT NULL "
    f"AND processing_time >= {EARLIEST_VALID_EPOCH} "
    "AND processing_time <= floor(epoch(received_at)) "
    "AND slot_occupancy IS NOT NULL AND NOT isnan(slot_occupancy) "
    "AND slot_occupancy >= 0 AND slot_occupancy < 65535"
)
CLEAN_CTE = f"{DISTINCT_OBS_CTE}, clean AS (SELECT * FROM obs WHERE {CLEAN_PREDICATE})"
SPLIT_EXPR = "(('0x' || substr(md5('42:' || reading_id), 1, 8))::BIGINT < 0.2 * 4294967296)"


def duckdb_calendar(t: str) -> str:
    """DuckDB select-list of the eight calendar parts of the epoch column ``t``."""
    ts = f"make_timestamp({t} * 1000000)"
    return (
        f"(dayofweek({ts}) + 1)::INT AS dayOfWeek, day({ts})::INT AS dayOfMonth, "
        f"((day({ts}) + dayofweek(date_trunc('month', {ts})) - 1) // 7 + 1)::INT AS weekOfMonth, "
        f"year({ts})::INT AS \"year\", month({ts})::INT AS \"month\", hour({ts})::INT AS \"hour\", "
        f"minute({ts})::INT AS \"minute\", second({ts})::INT AS \"second\""
    )


# ---------------------------------------------------------------------------
# Look at the data
# ---------------------------------------------------------------------------


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` smallest reading ids with all columns: a repeatable first look.

    The smallest ids are found from the id column alone; the largest of them
    then bounds the scan of all columns.
    """
    obs = tables.observations(spark, tables_dir)
    last = obs.select("reading_id").distinct().orderBy("reading_id").limit(n).agg(F.max("reading_id")).first()[0]
    return distinct_by_key(obs.filter(F.col("reading_id") <= F.lit(last)), "reading_id").orderBy("reading_id")


PREVIEW_ROWS_SQL = f"WITH {DISTINCT_OBS_CTE} SELECT * FROM obs ORDER BY reading_id LIMIT 20"


def dedupe_readings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one row per reading with its delivery count, replacing earlier output; return the table."""
    path = output_path or scratch_path(spark, "deduplicated-readings")
    deduped = with_delivery_count(tables.observations(spark, tables_dir), "reading_id")
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DEDUPE_READINGS_SQL = """
SELECT reading_id, any_value(processing_time) AS processing_time, any_value(carpark_id) AS carpark_id,
       any_value(slot_occupancy) AS slot_occupancy, any_value(received_at) AS received_at,
       count(*) AS deliveries
FROM observations GROUP BY reading_id
"""


def holdout_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every reading's side of the repeatable 80/20 split."""
    return distinct_readings(spark, tables_dir).select(
        "reading_id", is_test("reading_id", test_share, seed).alias("is_test")
    )


HOLDOUT_SPLIT_SQL = f"SELECT DISTINCT reading_id, {SPLIT_EXPR} AS is_test FROM observations"


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading with its delivery count, ``valid`` and the first failing check."""
    deduped = with_delivery_count(tables.observations(spark, tables_dir), "reading_id")
    return deduped.select(
        "reading_id",
        "processing_time",
        "carpark_id",
        "slot_occupancy",
        "deliveries",
        rejection_reason().isNull().alias("valid"),
        rejection_reason().alias("reason"),
    )


def observation_validation(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Split readings into a clean table and a quarantine with reasons.

    One pass writes both tables, as ``status=clean/`` and
    ``status=quarantine/`` under ``output_path`` (each readable on its own),
    then ``reason_counts/`` from the quarantine; the validated table is
    returned from what was written.
    """
    path = output_path or scratch_path(spark, "validated-readings")
    validated = validate_readings(spark, tables_dir).withColumn(
        "status", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    validated.drop("valid").write.mode("overwrite").partitionBy("status").parquet(path)
    written = spark.read.parquet(path)
    quarantine = written.filter(F.col("status") == "quarantine")
    quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("readings")).write.mode("overwrite").parquet(
        f"{path}-reason-counts"
    )
    return written.select(
        "reading_id",
        "processing_time",
        "carpark_id",
        "slot_occupancy",
        "deliveries",
        (F.col("status") == "clean").alias("valid"),
        "reason",
    )


OBSERVATION_VALIDATION_SQL = f"""
WITH d AS (
  SELECT reading_id, any_value(processing_time) AS processing_time, any_value(carpark_id) AS carpark_id,
         any_value(slot_occupancy) AS slot_occupancy, any_value(received_at) AS received_at,
         count(*) AS deliveries
  FROM observations GROUP BY reading_id),
r AS (
  SELECT *, CASE
    WHEN carpark_id IS NULL THEN 'null_carpark'
    WHEN processing_time IS NULL THEN 'null_time'
    WHEN processing_time < {EARLIEST_VALID_EPOCH} OR processing_time > floor(epoch(received_at))
      THEN 'time_out_of_range'
    WHEN slot_occupancy IS NULL THEN 'null_occupancy'
    WHEN isnan(slot_occupancy) THEN 'nan_occupancy'
    WHEN slot_occupancy < 0 THEN 'negative_occupancy'
    WHEN slot_occupancy >= 65535 THEN 'occupancy_overflow'
  END AS reason FROM d)
SELECT reading_id, processing_time, carpark_id, slot_occupancy, deliveries,
       reason IS NULL AS valid, reason
FROM r
"""


# ---------------------------------------------------------------------------
# Car park and day reports
# ---------------------------------------------------------------------------


def busiest_carparks_top20(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` car parks with the most readings, their rank and share of all readings."""
    readings = distinct_readings(spark, tables_dir).select("reading_id", "carpark_id")
    # One aggregate gives both the per-car-park counts and, summed, the total.
    per_carpark = readings.groupBy("carpark_id").agg(F.count(F.lit(1)).alias("readings"))
    total = per_carpark.agg(F.sum("readings"))
    top = per_carpark.filter(F.col("carpark_id").isNotNull()).orderBy(F.desc("readings"), F.asc("carpark_id")).limit(k)
    # Ranking the k surviving rows is one small task.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("carpark_id"))))
    return ranked.select(
        F.col("rank").cast("int"),
        "carpark_id",
        "readings",
        (F.col("readings") / total.scalar()).cast("double").alias("share"),
    )


BUSIEST_CARPARKS_TOP20_SQL = f"""
WITH {DISTINCT_OBS_CTE},
c AS (SELECT carpark_id, count(*) AS readings FROM obs WHERE carpark_id IS NOT NULL GROUP BY carpark_id),
r AS (SELECT row_number() OVER (ORDER BY readings DESC, carpark_id) AS rank, carpark_id, readings FROM c)
SELECT rank::INT AS rank, carpark_id, readings, readings / (SELECT count(*) FROM obs) AS share
FROM r WHERE rank <= 20
"""


def daily_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and clean readings per car park and UTC day, glitch dates included."""
    readings = distinct_by_key(
        tables.observations(spark, tables_dir).filter(
            F.col("carpark_id").isNotNull() & F.col("processing_time").isNotNull()
        ),
        "reading_id",
    )
    return readings.groupBy("carpark_id", cal.utc_date("processing_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(occupancy_ok(), F.lit(1))).alias("clean"),
    )


DAILY_READING_COUNTS_SQL = f"""
WITH {DISTINCT_OBS_CTE}
SELECT carpark_id, make_timestamp(processing_time * 1000000)::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE slot_occupancy IS NOT NULL AND NOT isnan(slot_occupancy)
                        AND slot_occupancy >= 0 AND slot_occupancy < 65535) AS clean
FROM obs WHERE carpark_id IS NOT NULL AND processing_time IS NOT NULL
GROUP BY 1, 2
"""


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupancy per car park, day of week and UTC hour over clean readings."""
    clean = clean_readings(spark, tables_dir)
    return clean.groupBy(
        "carpark_id",
        cal.day_of_week("processing_time").alias("dayOfWeek"),
        cal.hour("processing_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("slot_occupancy").alias("mean_occupancy"))


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {CLEAN_CTE}
SELECT carpark_id, (dayofweek(make_timestamp(processing_time * 1000000)) + 1)::INT AS dayOfWeek,
       hour(make_timestamp(processing_time * 1000000))::INT AS "hour",
       count(*) AS readings, avg(slot_occupancy) AS mean_occupancy
FROM clean GROUP BY 1, 2, 3
"""


def carpark_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car park count, mean, sample deviation, range and non-whole values of the label."""
    clean = clean_readings(spark, tables_dir)
    o = F.col("slot_occupancy")
    return clean.groupBy("carpark_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(o).alias("mean"),
        F.stddev_samp(o).alias("stddev"),
        F.min(o).alias("min"),
        F.max(o).alias("max"),
        F.count(F.when(o != F.floor(o), F.lit(1))).alias("fractional"),
    )


CARPARK_LABEL_STATS_SQL = f"""
WITH {CLEAN_CTE}
SELECT carpark_id, count(*) AS readings, avg(slot_occupancy) AS mean, stddev_samp(slot_occupancy) AS stddev,
       min(slot_occupancy) AS min, max(slot_occupancy) AS max,
       count(*) FILTER (WHERE slot_occupancy <> floor(slot_occupancy)) AS fractional
FROM clean GROUP BY carpark_id
"""


def carpark_reporting_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car park: clean readings, first and last reading time and active UTC days."""
    clean = clean_readings(spark, tables_dir)
    return clean.groupBy("carpark_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.timestamp_seconds(F.min("processing_time")).alias("first_time"),
        F.timestamp_seconds(F.max("processing_time")).alias("last_time"),
        F.count_distinct(cal.utc_date("processing_time")).alias("active_days"),
    )


CARPARK_REPORTING_SPAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT carpark_id, count(*) AS readings,
       make_timestamp(min(processing_time) * 1000000) AS first_time,
       make_timestamp(max(processing_time) * 1000000) AS last_time,
       count(DISTINCT make_timestamp(processing_time * 1000000)::DATE) AS active_days
FROM clean GROUP BY carpark_id
"""


def late_reading_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per car park (null its own group): readings, those received over an hour late, and the worst delay."""
    readings = distinct_readings(spark, tables_dir)
    delay = received_epoch() - F.col("processing_time")
    return (
        readings.withColumn("delay", delay)
        .groupBy("carpark_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("delay") > late_after_seconds, F.lit(1))).alias("late"),
            F.max("delay").alias("max_delay"),
        )
    )


LATE_READING_REPORT_SQL = f"""
WITH {DISTINCT_OBS_CTE},
d AS (SELECT carpark_id, floor(epoch(received_at))::BIGINT - processing_time AS delay FROM obs)
SELECT carpark_id, count(*) AS readings, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay
FROM d GROUP BY carpark_id
"""


FEATURE_SUMMARY_COLUMNS = ("processing_time", "carpark_id") + cal.CALENDAR_PARTS + ("slot_occupancy",)


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every model input and the label.

    One aggregation pass computes all columns at once; the wide one-row
    result is then turned into one row per feature with ``stack``.
    """
    clean = clean_readings(spark, tables_dir).withColumns(cal.calendar_columns("processing_time"))
    aggs = []
    for c in FEATURE_SUMMARY_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = clean.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in FEATURE_SUMMARY_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(FEATURE_SUMMARY_COLUMNS)}, {stack_args}) AS (feature, count, mean, stddev, min, max)"
    ).select(
        "feature",
        F.col("count").cast("long"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
    )


FEATURE_SUMMARY_STATS_SQL = (
    f"WITH {CLEAN_CTE}, f AS (SELECT processing_time, carpark_id, {duckdb_calendar('processing_time')}, "
    "slot_occupancy FROM clean) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count(\"{c}\") AS count, avg(\"{c}\"::DOUBLE) AS mean, "
        f"stddev_samp(\"{c}\"::DOUBLE) AS stddev, min(\"{c}\")::DOUBLE AS min, max(\"{c}\")::DOUBLE AS max FROM f"
        for c in FEATURE_SUMMARY_COLUMNS
    )
)


# ---------------------------------------------------------------------------
# Approximate summaries: mergeable sketches with partial aggregation
# ---------------------------------------------------------------------------


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of occupancy per car park from quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    1/accuracy of the group's rows) and merges partial summaries, so a car park
    with a third of the rows is summarised across many tasks.
    """
    clean = clean_readings(spark, tables_dir)
    q = F.percentile_approx("slot_occupancy", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("carpark_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "carpark_id",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of the delay between taking and receiving a reading."""
    readings = distinct_by_key(tables.observations(spark, tables_dir).filter(time_in_range()), "reading_id")
    delay = received_epoch() - F.col("processing_time")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return readings.agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "readings",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_distinct_carparks_per_day(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct car parks reporting on each UTC day, from HyperLogLog sketches.

    The sketch counts exactly while a day has few car parks and switches to
    the HyperLogLog estimate (relative error about 1.04 / 2**(lg_config_k/2))
    for large ones; sketches merge across partitions. Repeated deliveries do
    not change a distinct count, so no dedupe pass is needed.
    """
    obs = tables.observations(spark, tables_dir).filter(
        F.col("carpark_id").isNotNull() & F.col("processing_time").isNotNull()
    )
    return obs.groupBy(cal.utc_date("processing_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("carpark_id", lg_config_k)).cast("long").alias("carparks")
    )


def approx_busiest_carparks(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01, counters: int = 10_000
) -> DataFrame:
    """Car parks holding at least ``min_share`` of all rows (repeats included), in one scan.

    A frequent-items sketch and the row count come from the same aggregate.
    At most ``1 / min_share`` car parks can qualify; with up to ``counters``
    car parks the counts are exact.
    """
    most = int(1 / min_share)
    found = tables.observations(spark, tables_dir).agg(
        F.expr(f"approx_top_k(carpark_id, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    rows = found.select("total", F.inline("top")).filter(F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("total")))
    return rows.select(F.col("item").alias("carpark_id"), F.col("count").alias("readings"))


# ---------------------------------------------------------------------------
# Baselines a trained model has to beat
# ---------------------------------------------------------------------------


def _side_sums(split: DataFrame, *cells: str) -> DataFrame:
    """Per cell: rows and label sum of the training side; rows, sum and sum of squares of the test side."""
    y, test = F.col("slot_occupancy"), F.col("is_test")
    zero = F.lit(0.0)
    return split.groupBy(*cells).agg(
        F.count_if(~test).alias("train_rows"),
        F.coalesce(F.sum(F.when(~test, y)), zero).alias("train_sum"),
        F.count_if(test).alias("test_rows"),
        F.coalesce(F.sum(F.when(test, y)), zero).alias("test_sum"),
        F.coalesce(F.sum(F.when(test, y * y)), zero).alias("test_squares"),
    )


def _test_error(prediction: Column) -> Column:
    """Summed squared error of one prediction for all test rows of a cell."""
    return F.col("test_squares") - 2 * prediction * F.col("test_sum") + F.col("test_rows") * prediction * prediction


def mean_predictor_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of predicting the mean training label for every test reading."""
    sums = _side_sums(with_split(clean_readings(spark, tables_dir)))
    mean = F.try_divide("train_sum", "train_rows")
    return sums.select("train_rows", "test_rows", mean.alias("train_mean"), F.try_divide(_test_error(mean), "test_rows").alias("test_mse"))


MEAN_PREDICTOR_BASELINE_SQL = f"""
WITH {CLEAN_CTE}, s AS (SELECT slot_occupancy AS y, {SPLIT_EXPR} AS is_test FROM clean),
m AS (SELECT count(*) AS train_rows, avg(y) AS train_mean FROM s WHERE NOT is_test)
SELECT m.train_rows, (SELECT count(*) FROM s WHERE is_test) AS test_rows, m.train_mean,
       (SELECT avg((m.train_mean - y) ^ 2) FROM s WHERE is_test) AS test_mse
FROM m
"""


def profile_predictions(train: DataFrame, rows: DataFrame, label: str = "slot_occupancy") -> DataFrame:
    """Predict each row by the training mean of its (car park, weekday, hour) cell, else car park, else overall.

    Adds ``prediction`` and ``from_cell`` to ``rows``. One pass over the
    training rows builds per-cell sums and counts; the car-park and overall
    means are rolled up from those cells.
    """

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({"_dow": cal.day_of_week("processing_time"), "_hour": cal.hour("processing_time")})

    sums = (
        keyed(train)
        .groupBy("carpark_id", "_dow", "_hour")
        .agg(F.sum(label).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    cells = sums.select("carpark_id", "_dow", "_hour", (F.col("_sum") / F.col("_n")).alias("_cell_mean"))
    carparks = sums.groupBy("carpark_id").agg((F.sum("_sum") / F.sum("_n")).alias("_carpark_mean"))
    overall = sums.agg(F.sum("_sum") / F.sum("_n")).scalar()
    joined = keyed(rows).join(cells, ["carpark_id", "_dow", "_hour"], "left")
    joined = joined.join(carparks, "carpark_id", "left")
    return joined.withColumns(
        {
            "prediction": F.coalesce("_cell_mean", "_carpark_mean", overall),
            "from_cell": F.col("_cell_mean").isNotNull(),
        }
    ).drop("_dow", "_hour", "_cell_mean", "_carpark_mean")


def profile_baseline_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the hour-of-week profile baseline and how many test rows fell back.

    All test rows of a cell get the same prediction, so the error follows from
    the cells' sums and no row is joined with the profile.
    """
    split = with_split(clean_readings(spark, tables_dir)).withColumns(
        {"_dow": cal.day_of_week("processing_time"), "_hour": cal.hour("processing_time")}
    )
    cells = _side_sums(split, "carpark_id", "_dow", "_hour")
    carparks = cells.groupBy("carpark_id").agg(F.try_divide(F.sum("train_sum"), F.sum("train_rows")).alias("carpark_mean"))
    overall = cells.agg(F.try_divide(F.sum("train_sum"), F.sum("train_rows"))).scalar()
    prediction = F.coalesce(F.try_divide("train_sum", "train_rows"), "carpark_mean", overall)
    scored = cells.join(carparks, "carpark_id").withColumn("prediction", prediction)
    return scored.agg(
        F.sum("test_rows").alias("test_rows"),
        F.try_divide(F.sum(_test_error(F.col("prediction"))), F.sum("test_rows")).alias("test_mse"),
        F.coalesce(F.sum(F.when(F.col("train_rows") == 0, F.col("test_rows"))), F.lit(0)).alias("fallback_rows"),
    )


PROFILE_BASELINE_MSE_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT carpark_id, (dayofweek(make_timestamp(processing_time * 1000000)) + 1) AS dow,
             hour(make_timestamp(processing_time * 1000000)) AS hr, slot_occupancy AS y,
             {SPLIT_EXPR} AS is_test FROM clean),
cell AS (SELECT carpark_id, dow, hr, avg(y) AS m FROM s WHERE NOT is_test GROUP BY ALL),
cp AS (SELECT carpark_id, avg(y) AS m FROM s WHERE NOT is_test GROUP BY ALL),
allm AS (SELECT avg(y) AS m FROM s WHERE NOT is_test),
p AS (SELECT s.y, cell.m AS cm, coalesce(cell.m, cp.m, (SELECT m FROM allm)) AS pred
      FROM s LEFT JOIN cell USING (carpark_id, dow, hr) LEFT JOIN cp USING (carpark_id) WHERE s.is_test)
SELECT count(*) AS test_rows, avg((pred - y) ^ 2) AS test_mse, count(*) FILTER (WHERE cm IS NULL) AS fallback_rows
FROM p
"""


def scoring_drift_report(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """How far each car park's readings since ``cutoff`` (UTC) drift from its earlier hour-of-week profile.

    The profile comes from earlier training readings. ``usual_mse`` is its
    error on the earlier test readings, the bar for ``recent_mse``.
    """
    clean = with_split(clean_readings(spark, tables_dir)).withColumn("recent", F.col("received_at") >= cal.utc_instant(cutoff))
    train = clean.filter("not recent and not is_test")
    scored = profile_predictions(train, clean.filter("recent or is_test"))
    recent, y = F.col("recent"), F.col("slot_occupancy")
    error = F.pow(y - F.col("prediction"), 2)
    report = scored.groupBy("carpark_id").agg(
        F.count_if(recent).alias("recent_readings"),
        F.avg(F.when(recent, y)).alias("observed_mean"),
        F.avg(F.when(recent, F.col("prediction"))).alias("expected_mean"),
        F.avg(F.when(recent, error)).alias("recent_mse"),
        F.avg(F.when(~recent, error)).alias("usual_mse"),
    )
    return report.filter("recent_readings > 0")


def hourly_lag_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupancy per car park and hour, with that of one hour, one day and one week before.

    A lag is null when exactly that hour has no clean reading. A car park has
    one row per hour, so its window stays small however many readings it has.
    """
    second = F.col("processing_time")
    start = (second - F.pmod(second, F.lit(3600))).alias("start")
    hours = clean_readings(spark, tables_dir).groupBy("carpark_id", start).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("slot_occupancy").alias("occupancy")
    )
    by_time = Window.partitionBy("carpark_id").orderBy("start")
    lag = lambda n: F.first("occupancy").over(by_time.rangeBetween(-3600 * n, -3600 * n)).alias(f"lag_{n}h")
    return hours.select("carpark_id", F.timestamp_seconds("start").alias("hour_start"), "readings", "occupancy", lag(1), lag(24), lag(168))


# ---------------------------------------------------------------------------
# Scoring requests
# ---------------------------------------------------------------------------


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id: repeated requests collapsed."""
    return distinct_by_key(tables.scoring_requests(spark, tables_dir), "request_id")


def request_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and HHMM time of every request's UTC time."""
    requests = distinct_requests(spark, tables_dir)
    return requests.select(
        "request_id", "carpark_id", *[c.alias(n) for n, c in cal.calendar_columns("processing_time", cal.ALL_PARTS).items()]
    )


REQUEST_CALENDAR_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests)
SELECT request_id, carpark_id, {duckdb_calendar('processing_time')},
       (hour(make_timestamp(processing_time * 1000000)) * 100
        + minute(make_timestamp(processing_time * 1000000)))::INT AS timeOfDay
FROM r
"""


def requests_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag requests with missing inputs, unseen car parks or times outside the observed span."""
    requests = distinct_requests(spark, tables_dir)
    # Repeats change neither the car parks nor the span, so they are left in.
    clean = tables.observations(spark, tables_dir).filter(is_clean())
    t = F.col("processing_time")
    known = clean.groupBy("carpark_id").agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    span = known.agg(F.struct(F.min("_lo").alias("lo"), F.max("_hi").alias("hi"))).scalar()
    flagged = requests.join(known.select("carpark_id", F.lit(True).alias("_known")), "carpark_id", "left")
    return flagged.select(
        "request_id",
        (t.isNotNull() & F.col("carpark_id").isNotNull()).alias("has_inputs"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_carpark"),
        F.coalesce(t.between(span["lo"], span["hi"]), F.lit(False)).alias("in_span"),
    )


REQUESTS_COVERAGE_CHECK_SQL = f"""
WITH {CLEAN_CTE}, r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
k AS (SELECT DISTINCT carpark_id FROM clean),
sp AS (SELECT min(processing_time) AS lo, max(processing_time) AS hi FROM clean)
SELECT r.request_id, (r.processing_time IS NOT NULL AND r.carpark_id IS NOT NULL) AS has_inputs,
       (k.carpark_id IS NOT NULL) AS known_carpark,
       coalesce(r.processing_time BETWEEN (SELECT lo FROM sp) AND (SELECT hi FROM sp), false) AS in_span
FROM r LEFT JOIN k ON r.carpark_id = k.carpark_id
"""
