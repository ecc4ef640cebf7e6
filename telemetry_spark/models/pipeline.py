"""Shared session data for the models, and the one entry point that runs them all."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.models import classifier, forecast, isolation_forest, kmeans
from telemetry_spark.models.features import FEATURES, Z_FEATURES, feature_stats, keep, session_features, with_z
from telemetry_spark.sources.versions import current_version, new_version, publish
from telemetry_spark.tables import Tables


@dataclass
class SessionData:
    """The feature table, materialized once, and its standardized form (a projection of it)."""

    features: DataFrame
    scaled: DataFrame

    @property
    def z(self) -> DataFrame:
        return self.scaled.select("session_id", *Z_FEATURES)


def session_data(t: Tables) -> SessionData:
    features = keep(session_features(t))
    return SessionData(features, with_z(features, feature_stats(features)))


def kept_session_data(t: Tables, root: str, made_from: str) -> SessionData:
    """The feature table that is kept below ``root`` for this state of the inputs; built only where there is none yet."""
    spark = t.api_requests.sparkSession
    folder = current_version(spark, root, made_from)
    if folder is None:
        folder = new_version(root)
        session_features(t).write.parquet(folder)
        publish(spark, folder, made_from)
    schema = "session_id string, practice string, " + ", ".join(f"{name} double" for name in FEATURES)
    features = spark.read.schema(schema).parquet(folder)
    return SessionData(features, with_z(features, feature_stats(features)))


def ml_run_all(
    t: Tables,
    data: SessionData,
    contamination: float = 0.05,
    max_depth: int = 5,
    n_clusters: int = 4,
    days_ahead: int = 30,
) -> DataFrame:
    """Runs anomaly detection, practice classification, clustering and the cost forecast.

    The three session models share the feature table ``data``. The four models are
    independent and are submitted from concurrent driver threads, so their
    Spark jobs overlap on the cluster. Returns one row
    per headline result: ``(model, metric, value)``.
    """
    spark = t.api_requests.sparkSession

    def anomalies():
        summary = isolation_forest.anomaly_summary(isolation_forest.anomaly_scores(data.z, contamination), contamination)
        row = summary.collect()[0]
        return [
            ("anomaly", "sessions", float(row["total_sessions"])),
            ("anomaly", "anomalies", float(row["anomaly_count"])),
            ("anomaly", "contamination", float(contamination)),
        ]

    def classes():
        if data.features.isEmpty():
            return [("classifier", "training_accuracy", 0.0), ("classifier", "cv_mean_accuracy", 0.0)]
        clf = classifier.fit_classifier(data.features, max_depth=max_depth)
        pred = classifier.predictions(clf, data.features)
        train = pred.agg(F.avg((F.col("practice") == F.col("predicted_practice")).cast("double"))).collect()[0][0]
        cv = classifier.cv_scores(data.features, max_depth=max_depth).agg(F.avg("accuracy")).collect()[0][0]
        return [
            ("classifier", "training_accuracy", float(train or 0.0)),
            ("classifier", "cv_mean_accuracy", float(cv or 0.0)),
            ("classifier", "max_depth", float(max_depth)),
        ]

    def clusters():
        _, inertia = kmeans.fit_kmeans(data.z, k=n_clusters) if not data.z.isEmpty() else (None, 0.0)
        return [("clustering", "clusters", float(n_clusters)), ("clustering", "inertia", float(inertia))]

    def trend():
        fs = forecast.forecast_summary(t, days_ahead).collect()[0]
        return [
            ("forecast", "r2_score", float(fs["r2_score"])),
            ("forecast", "slope_per_day", float(fs["slope_per_day"])),
            ("forecast", "forecast_total", float(fs["forecast_total"])),
            ("forecast", "days_ahead", float(days_ahead)),
        ]

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(lambda run: run(), [anomalies, classes, clusters, trend]))
    rows = [row for part in parts for row in part]
    return spark.createDataFrame(rows, "model string, metric string, value double")


__all__ = ["FEATURES", "SessionData", "kept_session_data", "ml_run_all", "session_data"]
