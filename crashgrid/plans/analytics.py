"""Approximate reports, sampling, hotspot detection and learned models.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
  quantiles the Greenwald-Khanna sketch (``percentile_approx``); both merge
  partial sketches across tasks, so a hot key never collects its rows.
* Dense map cells are joined into hotspots by distributed connected
  components: min-label propagation over cell adjacency with a pointer jump
  each round, lineage cut by a checkpoint every round.  The cell graph is
  bounded by the map area, not by the number of crashes.
* Models come from Spark MLlib, trained on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.calendar import weekday_name, weekday_number
from crashgrid.functions.text import canonical_label


def distinct_per_group(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (NULL group kept)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(out))


def weekday_quantiles(t: DataFrame, ts: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Rows, approximate median and 90th percentile of ``value`` per weekday of ``ts``."""
    q = F.percentile_approx(F.col(value), [0.5, 0.9], accuracy)
    return (
        t.where(F.col(ts).isNotNull())
        .groupBy(weekday_name(ts).alias("weekday"), weekday_number(ts).alias("weekday_no"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("weekday", "weekday_no", "rows",
                F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def frequent_values(df: DataFrame, value: str, share: float = 0.01, skip_empty: bool = True) -> DataFrame:
    """Values carrying at least ``share`` of all rows, with their row counts.

    Counted in one aggregation pass with map-side combining; the counts are
    exact, which is within any error bound a frequent-items sketch allows.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("lines"))
    total = df.select(F.count(F.lit(1))).scalar()
    out = counts.where(F.col("lines") >= total * share)
    if skip_empty:
        out = out.where(F.col(value) != "")
    return out.select(value, "lines")


def sampled_share(t: DataFrame, group: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each group's share of a Bernoulli sample of the rows."""
    sample = t.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy(group).agg(F.count(F.lit(1)).alias("sampled_rows"))
    return counts.withColumn(
        "share", F.col("sampled_rows").cast("double") / F.sum("sampled_rows").over(Window.partitionBy())
    )


def dense_cells(points: DataFrame, x: str, y: str, size: float, threshold: int) -> DataFrame:
    """Grid cells ``(cell_x, cell_y)`` holding at least ``threshold`` points."""
    cells = points.select(F.floor(F.col(x) / size).alias("cell_x"), F.floor(F.col(y) / size).alias("cell_y"))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("lines")).where(
        F.col("lines") >= threshold)


def cell_components(cells: DataFrame) -> DataFrame:
    """Connected components of cells touching by edge or corner.

    Returns each cell with ``comp_x, comp_y``: the smallest cell of its
    component by ``(cell_x, cell_y)``.  Labels shrink every round until none
    changes; the pointer jump lets labels travel further than one cell per
    round, so it settles in at most as many rounds as the component is wide,
    and usually far fewer.
    """
    node = F.struct("cell_x", "cell_y")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    nodes = cells.select(node.alias("v")).checkpoint()
    near = nodes.select("v", F.explode(offsets).alias("o")).select(
        "v", F.struct((F.col("v.cell_x") + F.col("o.dx")).alias("cell_x"),
                      (F.col("v.cell_y") + F.col("o.dy")).alias("cell_y")).alias("u"))
    edges = near.join(nodes.select(F.col("v").alias("u")), "u").select("v", "u").checkpoint()
    labels = nodes.select("v", F.col("v").alias("label"))
    changed = True
    while changed:
        # Smallest label in the closed neighbourhood.
        from_nbrs = edges.join(labels.select(F.col("v").alias("u"), F.col("label").alias("nl")), "u").groupBy(
            "v").agg(F.min("nl").alias("nl"))
        step = labels.join(from_nbrs, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jump: take the label of the label.
        jump = step.join(step.select(F.col("v").alias("label"), F.col("label").alias("ll")), "label", "left")
        new = jump.select("v", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = new.join(labels.select("v", F.col("label").alias("old")), "v").where(
            F.col("label") != F.col("old")).limit(1).count() > 0
        labels = new
    return labels.select(F.col("v.cell_x").alias("cell_x"), F.col("v.cell_y").alias("cell_y"),
                         F.col("label.cell_x").alias("comp_x"), F.col("label.cell_y").alias("comp_y"))


def hotspots(points: DataFrame, x: str, y: str, size: float = 0.005, threshold: int = 200) -> DataFrame:
    """Connected groups of dense cells: smallest cell, number of cells, lines."""
    dense = dense_cells(points, x, y, size, threshold).checkpoint()
    comps = cell_components(dense.select("cell_x", "cell_y"))
    return dense.join(comps, ["cell_x", "cell_y"]).groupBy("comp_x", "comp_y").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("lines").cast("bigint").alias("lines")
    ).select(F.col("comp_x").cast("bigint").alias("cell_x"), F.col("comp_y").cast("bigint").alias("cell_y"),
             "cells", "lines")


def location_clusters(points: DataFrame, x: str, y: str, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means over positions: cluster, centre and number of points.

    Longitudes are shrunk by the cosine of the mean latitude, so a step east
    counts as much as a step north."""
    shrink = points.select(F.cos(F.radians(F.avg(y)))).first()[0] or 1.0
    scaled = points.withColumn("_east", F.col(x) * shrink)
    feats = VectorAssembler(inputCols=["_east", y], outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(feats)
    centres = model.clusterCenters()
    assigned = model.transform(feats).groupBy("cluster").agg(F.count(F.lit(1)).alias("lines"))
    spark = points.sparkSession
    # k centre rows, one per cluster.
    centre_df = spark.createDataFrame([(i, float(c[0]) / shrink, float(c[1])) for i, c in enumerate(centres)],
                                      "cluster int, center_longitude double, center_latitude double")
    return centre_df.join(assigned, "cluster", "left").fillna(0, ["lines"])


# Road, weather, light and control conditions of a crash.
INJURY_FEATURES = ("ROAD_DEFECT", "ROADWAY_SURFACE_COND", "TRAFFICWAY_TYPE", "ALIGNMENT", "WEATHER_CONDITION",
                   "LIGHTING_CONDITION", "TRAFFIC_CONTROL_DEVICE", "DEVICE_CONDITION")


def injury_model(t: DataFrame, features=INJURY_FEATURES, test_share: float = 0.2, seed: int = 11):
    """Logistic regression of 'any injury' on crash conditions.

    Rows are split by a hash of CRASH_RECORD_ID, so repeated lines of one
    crash never sit on both sides.  Returns the fitted pipeline model and a
    one-row DataFrame of held-out metrics.
    """
    # Variants of a label are one category, and so are blank and missing conditions.
    conds = [F.when(canonical_label(c) == "", F.lit("(blank)")).otherwise(canonical_label(c)).alias(c)
             for c in features]
    data = t.select(*conds, "CRASH_RECORD_ID", (F.col("INJURIES_TOTAL") > 0).cast("double").alias("label"))
    bucket = F.pmod(F.xxhash64("CRASH_RECORD_ID"), F.lit(100))
    train = data.where(bucket >= int(test_share * 100))
    test = data.where(bucket < int(test_share * 100))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in features]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in features], outputCols=[f"{c}_v" for c in features],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in features], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("injury_rate"),
    ).withColumn("area_under_roc", F.lit(auc)).withColumn(
        "majority_accuracy", F.greatest(F.col("injury_rate"), 1 - F.col("injury_rate"))
    ).withColumn("train_rows", F.lit(train.count()))
    return model, metrics


def _day_features(days: DataFrame, first_day) -> DataFrame:
    return days.withColumn("t", F.datediff("crash_day", F.lit(first_day)).cast("double")).withColumn(
        "dow", F.dayofweek("crash_day").cast("string")).withColumn("month", F.month("crash_day").cast("string"))


def daily_forecast(daily: DataFrame, horizon: int = 28, holdout: int = 28):
    """Forecast crashes per day with a linear model of trend, weekday and month.

    ``daily`` has ``crash_day, crashes``.  The model is checked on the last
    ``holdout`` days first (mean absolute error beside a history-mean
    baseline), then refitted on all days and run ``horizon`` days ahead.
    Returns the forecast and the check.
    """
    spark = daily.sparkSession
    bounds = daily.agg(F.min("crash_day").alias("lo"), F.max("crash_day").alias("hi")).first()
    first_day, last_day = bounds["lo"], bounds["hi"]

    def pipeline():
        return Pipeline(stages=[
            StringIndexer(inputCols=["dow", "month"], outputCols=["dow_i", "month_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["dow_i", "month_i"], outputCols=["dow_v", "month_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["t", "dow_v", "month_v"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="crashes", regParam=0.1),
        ])

    hist = _day_features(daily.withColumn("crashes", F.col("crashes").cast("double")), first_day)
    cut = F.date_sub(F.lit(last_day), holdout)
    fit_part, check_part = hist.where(F.col("crash_day") <= cut), hist.where(F.col("crash_day") > cut)
    check_model = pipeline().fit(fit_part)
    mean_before = fit_part.agg(F.avg("crashes")).first()[0]
    check = check_model.transform(check_part).agg(
        F.avg(F.abs(F.col("prediction") - F.col("crashes"))).alias("model_mae"),
        F.avg(F.abs(F.lit(mean_before) - F.col("crashes"))).alias("mean_baseline_mae"),
        F.count(F.lit(1)).alias("holdout_days"),
    )
    model = pipeline().fit(hist)
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last_day), F.col("id").cast("int")).alias("crash_day"))
    pred = model.transform(_day_features(future, first_day)).select(
        "crash_day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_crashes"))
    return pred, check


def robust_anomalies(df: DataFrame, group: str, value: str, threshold: float = 3.5,
                     accuracy: int = 10000) -> DataFrame:
    """Rows whose ``value`` lies far from its group's median, in units of the
    group's median absolute deviation (modified z-score above ``threshold``).

    When over half of a group's values are equal, that deviation is 0 and the
    mean absolute deviation takes its place, so one odd value among equal ones
    gets a finite score that says how odd it is."""
    med = df.groupBy(group).agg(F.percentile_approx(value, 0.5, accuracy).alias("median"))
    with_med = df.join(med, group)
    mad = with_med.groupBy(group).agg(
        F.percentile_approx(F.abs(F.col(value) - F.col("median")), 0.5, accuracy).alias("mad"),
        F.avg(F.abs(F.col(value) - F.col("median"))).alias("_mean_dev"))
    far = F.col(value) - F.col("median")
    # Both factors turn the deviation into that of a normal distribution.
    scored = with_med.join(mad, group).withColumn(
        "score",
        F.when(F.col("mad") > 0, 0.6745 * far / F.col("mad"))
        .when(F.col("_mean_dev") > 0, far / (1.2533 * F.col("_mean_dev")))
        .otherwise(F.lit(0.0)),
    )
    return scored.where(F.abs(F.col("score")) > threshold).drop("_mean_dev")
