"""Models trained on trips: station clustering, weekly demand forecasts and duration prediction."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.analytics.stations import station_legs
from georec.analytics.trips import SIDES, trips_with_valid_distance
from georec.functions.times import (
    DAYPARTS,
    calendar_date,
    daypart,
    daypart_index,
    is_weekend,
)
from georec.operators.quantiles import limit_sketch_partitions
from georec.plans.lineage import materialize, materialize_with_metrics

TEST_DAYS = 7
KMEANS_ATTEMPTS = 10

# Prior strength: above this many departures, a station's weekly pattern outweighs the network's.
PATTERN_PRIOR_TRIPS = 20

# Trips this many times faster or slower than the median are outliers, not point-to-point rides.
PLAUSIBLE_PACE_RATIO = 2.5
# Fallback pace (about 12 km/h), used only when the training set is empty.
DEFAULT_SECONDS_PER_METRE = 0.3
# Ridge penalty expressed as a number of trips, so regularization weakens as the training set grows.
RIDGE_PENALTY_TRIPS = 1.0


def station_usage_clusters(
    trips: DataFrame, k: int = 4, min_legs: int = 11, seed: int = 42
) -> DataFrame:
    """Cluster stations with k-means on ``profile``, the distribution of their ``legs``.

    A profile holds the departure shares for the four dayparts, followed by the arrival shares.
    """
    slots = [
        (side, daypart_idx) for side in SIDES for daypart_idx in range(len(DAYPARTS))
    ]
    shares = [
        F.count_if((F.col("side") == side) & (F.col("part") == daypart_idx))
        / F.count("*")
        for side, daypart_idx in slots
    ]
    stations = materialize(
        station_legs(trips)
        .withColumn("part", daypart_index("time"))
        .groupBy("station_id")
        .agg(F.count("*").alias("legs"), F.array(shares).alias("profile"))
        .filter(F.col("legs") >= min_legs)
    )
    distinct_profiles = [
        row.profile
        for row in stations.select("profile").distinct().limit(k + 1).collect()
    ]
    if len(distinct_profiles) <= k:
        centroids = F.array(
            [F.lit(profile) for profile in sorted(distinct_profiles)]
        ).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.col("profile")) - 1
        return stations.withColumn("cluster_id", cluster_id.cast("int"))

    features_df = stations.withColumn("features", array_to_vector("profile"))
    for attempt in range(KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=100, tol=1e-6, predictionCol="cluster_id"
        )
        model = kmeans.fit(features_df)
        if 0 not in model.summary.clusterSizes:
            break
    return model.transform(features_df).drop("features")


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Return the last week's ``forecast`` and ``actual`` departures per station, date and daypart.

    Only earlier dates are used for training. Each station's departures are distributed over eight
    slots (four dayparts each for workdays and weekends), with shares shrunk towards the
    network-wide shares. This stabilizes low-volume stations while preserving the patterns of
    high-volume ones.
    """
    counts, metrics = materialize_with_metrics(
        station_legs(trips, "start")
        .withColumns({"trip_date": calendar_date("time"), "daypart": daypart("time")})
        .groupBy("station_id", "trip_date", "daypart")
        .agg(F.count("*").alias("actual")),
        last=F.max("trip_date"),
    )
    test_end = F.lit(metrics["last"]).cast("date")
    test_start = F.date_sub(test_end, TEST_DAYS - 1)
    slot_cols = ["weekend", "daypart"]
    history = counts.filter(F.col("trip_date") < test_start)
    history = history.withColumn("weekend", is_weekend("trip_date"))

    station_counts = history.groupBy("station_id", *slot_cols).agg(
        F.sum("actual").alias("own")
    )
    network_counts = history.groupBy(*slot_cols).agg(F.sum("actual").alias("network"))
    day_counts = history.groupBy("weekend").agg(
        F.count_distinct("trip_date").alias("days")
    )
    # Safe to broadcast: both tables have at most one row per slot.
    network_shares = network_counts.join(F.broadcast(day_counts), "weekend").withColumn(
        "network_share", F.col("network") / history.agg(F.sum("actual")).scalar()
    )

    forecast_grid = (
        history.groupBy("station_id")
        .agg(F.sum("actual").alias("volume"))
        .withColumn("trip_date", F.explode(F.sequence(test_start, test_end)))
        .withColumn("daypart", F.explode(F.lit(list(DAYPARTS))))
        .withColumn("weekend", is_weekend("trip_date"))
        .join(F.broadcast(network_shares), slot_cols, "left")
        .join(station_counts, ["station_id", *slot_cols], "left")
        .join(counts, ["station_id", "trip_date", "daypart"], "left")
    )
    prior = PATTERN_PRIOR_TRIPS
    smoothed_share = (F.zeroifnull("own") + prior * F.col("network_share")) / (
        F.col("volume") + prior
    )
    return forecast_grid.select(
        "station_id",
        "trip_date",
        "daypart",
        F.zeroifnull("actual").alias("actual"),
        F.zeroifnull(F.col("volume") * smoothed_share / F.col("days")).alias(
            "forecast"
        ),
    )


def predict_trip_durations(trips: DataFrame) -> DataFrame:
    """Return the last week's trips with ``distance_m`` and ``predicted_seconds``.

    A ridge regression of log pace, relative to the median, is trained on all earlier trips.
    Outlier paces are clipped and their trips down-weighted by the same factor, so multi-day
    rentals do not skew the model.
    """
    valid_trips = trips_with_valid_distance(trips).filter(
        F.col("start_time").isNotNull()
        & (F.col("trip_duration") > 0)
        & (F.col("distance_m") > 0)
    )
    test_end = F.lit(
        valid_trips.agg(F.max(calendar_date("start_time"))).first()[0]
    ).cast("date")
    is_test = calendar_date("start_time") > F.date_sub(test_end, TEST_DAYS)
    predicted_pace = _fit_pace_model(valid_trips.filter(~is_test))
    return valid_trips.filter(is_test).withColumn(
        "predicted_seconds", predicted_pace * F.col("distance_m")
    )


def _fit_pace_model(train_df: DataFrame) -> Column:
    """Fit the pace model and return predicted seconds per metre as a column expression."""
    features = _pace_features()
    pace = F.col("trip_duration") / F.col("distance_m")
    median_pace, num_trips = (
        limit_sketch_partitions(train_df)
        .agg(F.percentile_approx(pace, 0.5), F.count("*"))
        .first()
    )
    if not num_trips:
        return F.lit(DEFAULT_SECONDS_PER_METRE)

    log_ratio = F.log(pace / median_pace)
    clip_bound = F.lit(math.log(PLAUSIBLE_PACE_RATIO))
    label = F.greatest(-clip_bound, F.least(clip_bound, log_ratio))
    weight = F.exp(-F.abs(log_ratio - label))
    # Aggregate trips with identical features into one weighted training row.
    grouped = train_df.groupBy(
        *[feature.alias(f"feature_{i}") for i, feature in enumerate(features)]
    )
    total_weight = F.sum(weight)
    grouped = grouped.agg(
        (F.sum(weight * label) / total_weight).alias("label"),
        total_weight.alias("weight"),
    )
    feature_vector = array_to_vector(F.array(grouped.columns[: len(features)]))
    ridge = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY_TRIPS / num_trips, weightCol="weight"
    )
    model = ridge.fit(materialize(grouped).withColumn("features", feature_vector))
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    predicted_log_ratio = sum(
        (coef * feature for coef, feature in terms), F.lit(model.intercept)
    )
    return median_pace * F.exp(predicted_log_ratio)


def _pace_features() -> list[Column]:
    """Build coarsely binned features available at trip start. Nulls are imputed as 0."""
    log_km = F.rint(4 * F.log(F.col("distance_m") / 1000)) / 4
    age = F.year("start_time") - F.col("birth_year").cast("long")
    hour = F.hour("start_time")
    weekend = is_weekend("start_time")
    features = [
        log_km,
        F.least(log_km, F.lit(0.0)),
        F.when(age.between(10, 100), F.rint((age - 40) / 10)),
        F.col("user_type") == "Customer",
        F.col("gender") == 1,
        F.col("gender") == 2,
        weekend,
        ~weekend & (hour.between(7, 9) | hour.between(16, 19)),
        *[
            daypart_index("start_time") == daypart_idx
            for daypart_idx in range(1, len(DAYPARTS))
        ],
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
