"""A lap time model: predict a lap's time from the track, the car's
specification and the driver-aid settings.

Trained on valid stored laps with Spark ML, so fitting is a distributed pass
over the laps.  Laps are split deterministically (by a hash of ``id_lap``)
into training and held-out laps; predictions are returned for every valid
lap with the split marked, so held-out accuracy can be read off the result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import is_valid_lap
from pitwall.functions.text import status_key

CATEGORICAL = ("track_key", "engine_type", "drivetrain")
NUMERIC = ("track_length_km", "bhp", "displacement", "curb_weight", "turbo_flag", "abs_value", "abs_missing",
           "tc_value", "tc_missing", "esp_on", "esp_missing")


def lap_features(lap: DataFrame, car: DataFrame, engine: DataFrame, track: DataFrame) -> DataFrame:
    """Valid laps joined to their car, engine and track, as model columns."""
    cars = (car.select("id_car", "id_engine", "curb_weight", status_key("drivetrain").alias("drivetrain"))
               .join(engine.select("id_engine", "bhp", "displacement", "turbo",
                                   status_key("engine_type").alias("engine_type")), "id_engine"))
    tracks = track.select("id_track", F.col("track_length").cast("double").alias("track_length_km"))
    laps = lap.where(is_valid_lap()).select("id_lap", "id_track", "id_car", "laptime_ms", "abs_setting",
                                           "traction_control_setting", "esp")
    out = laps.join(cars, "id_car").join(F.broadcast(tracks), "id_track")
    return out.select(
        "id_lap", "id_track", "id_car", F.col("laptime_ms").cast("double").alias("label"),
        F.col("id_track").cast("string").alias("track_key"),
        F.coalesce("engine_type", F.lit("?")).alias("engine_type"),
        F.coalesce("drivetrain", F.lit("?")).alias("drivetrain"),
        "track_length_km", F.col("bhp").cast("double").alias("bhp"),
        F.col("displacement").cast("double").alias("displacement"),
        F.col("curb_weight").cast("double").alias("curb_weight"),
        F.col("turbo").cast("double").alias("turbo_flag"),
        F.coalesce(F.col("abs_setting").cast("double"), F.lit(0.0)).alias("abs_value"),
        F.col("abs_setting").isNull().cast("double").alias("abs_missing"),
        F.coalesce(F.col("traction_control_setting").cast("double"), F.lit(0.0)).alias("tc_value"),
        F.col("traction_control_setting").isNull().cast("double").alias("tc_missing"),
        F.coalesce(F.col("esp").cast("double"), F.lit(0.0)).alias("esp_on"),
        F.col("esp").isNull().cast("double").alias("esp_missing"),
        (F.pmod(F.xxhash64("id_lap"), F.lit(5)) == 0).alias("held_out"))


def laptime_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def laptime_model(lap: DataFrame, car: DataFrame, engine: DataFrame, track: DataFrame) -> DataFrame:
    """Predicted lap time for every valid lap, trained on the non-held-out laps.

    Columns: id_lap, id_track, id_car, laptime_ms, predicted_ms, error_ms,
    held_out.
    """
    features = lap_features(lap, car, engine, track)
    fitted = laptime_pipeline().fit(features.where(~F.col("held_out")))
    scored = fitted.transform(features)
    return scored.select("id_lap", "id_track", "id_car", F.col("label").cast("long").alias("laptime_ms"),
                         F.col("prediction").alias("predicted_ms"),
                         (F.col("prediction") - F.col("label")).alias("error_ms"), "held_out")
