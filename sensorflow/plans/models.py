"""Learned views of device behaviour: profile clusters and next-hour forecasts.

Both start from a native pre-aggregation to (device, hour) means, so the
learning steps work on one small row per device-hour, not on raw readings.
Documented sensor error codes are left out of training.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.time import hour_start, utc_hour_of_day
from sensorflow.schemas import SENSOR_ERROR_CODES
from sensorflow.sources.readings import timed_readings

HOURS = list(range(24))


def hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device and UTC hour, error codes excluded."""
    r = timed_readings(spark, tables_dir).where(
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
        & F.col("temperature").isNotNull() & ~F.col("temperature").isin(*SENSOR_ERROR_CODES))
    return r.groupBy("device_id", hour_start("event_time").alias("hour_start")).agg(
        F.avg("temperature").alias("temp"), F.count(F.lit(1)).alias("n"))


def daily_profiles(hourly: DataFrame) -> DataFrame:
    """Per device: mean temperature at each hour of day (24 columns), gaps filled with its mean."""
    by_hod = hourly.groupBy("device_id", utc_hour_of_day("hour_start").alias("hod")).agg(F.avg("temp").alias("t"))
    wide = by_hod.groupBy("device_id").pivot("hod", HOURS).agg(F.first("t"))
    overall = hourly.groupBy("device_id").agg(F.avg("temp").alias("mean_temperature"),
                                              F.count(F.lit(1)).alias("n_hours"))
    wide = wide.join(overall, "device_id")
    cols = [F.coalesce(F.col(str(h)), F.col("mean_temperature")).alias(f"h{h:02d}") for h in HOURS]
    return wide.select("device_id", "mean_temperature", "n_hours", *cols)


def device_behaviour_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7,
                              max_iter: int = 30) -> DataFrame:
    """Cluster devices by their standardised daily temperature profile (k-means, Lloyd iterations).

    Returns one row per device: cluster, distance to its centre, and profile summary.
    """
    profiles = daily_profiles(hourly_temperature(spark, tables_dir))
    features = [f"h{h:02d}" for h in HOURS]
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    centre = F.element_at(centre_col, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(feats, centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("device_id", F.col("cluster").cast("int"), dist.alias("distance"),
                      "n_hours", "mean_temperature")


def temperature_forecast(spark: SparkSession, tables_dir: str, recent_hours: int = 6,
                         damping: float = 0.5) -> DataFrame:
    """Forecast each device's mean temperature for the hour after its last observed hour.

    Model per device: its mean at that hour of day (its overall mean when the
    hour was never seen) plus a damped recent anomaly, the mean gap between
    its last ``recent_hours`` hourly means and their hour-of-day profile.
    """
    hourly = hourly_temperature(spark, tables_dir)
    return forecast_next_hour(hourly, recent_hours, damping)


def forecast_next_hour(hourly: DataFrame, recent_hours: int = 6, damping: float = 0.5) -> DataFrame:
    hod = hourly.withColumn("hod", utc_hour_of_day("hour_start"))
    profile = hod.groupBy("device_id", "hod").agg(F.avg("temp").alias("profile"))
    overall = hod.groupBy("device_id").agg(F.avg("temp").alias("level"), F.count(F.lit(1)).alias("n_hours"),
                                           F.max("hour_start").alias("last_hour"))
    scored = hod.join(profile, ["device_id", "hod"])
    newest = Window.partitionBy("device_id").orderBy(F.desc("hour_start"))
    recent = scored.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= recent_hours)
    anomaly = recent.groupBy("device_id").agg(F.avg(F.col("temp") - F.col("profile")).alias("anomaly"))
    nxt = overall.join(anomaly, "device_id").withColumn(
        "forecast_hour", F.col("last_hour") + F.expr("INTERVAL 1 HOUR"))
    nxt = nxt.withColumn("hod", utc_hour_of_day("forecast_hour"))
    nxt = nxt.join(profile, ["device_id", "hod"], "left")
    base = F.coalesce(F.col("profile"), F.col("level"))
    return nxt.select("device_id", "forecast_hour",
                      (base + F.lit(damping) * F.col("anomaly")).alias("forecast_temperature"),
                      "n_hours", F.col("last_hour").alias("last_observed_hour"))
