"""Demand model: how weekday, month, host city and temperature drive tickets sold per game.

Games are the (date, city) rows of the star that sold through a venue. The model is a ridge
regression of log tickets over one-hot weekday, month and city plus the host city's mean
temperature (missing temperatures are imputed with the training mean and flagged). On the log
scale effects multiply, so each coefficient reads as "this weekday / month / city / degree sells
exp(b) times as many tickets", which suits demand that varies by an order of magnitude between
games. It is fitted with Spark ML on the earlier seasons and evaluated on the latest one, which is
held out; every game gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import iso_weekday, season_label
from turnstile.plans.reports import Sales

GAME_FEATURES = ("weekday", "month", "home_city", "avg_temp_c")


def game_features(star: Sales) -> DataFrame:
    """One row per game: tickets sold, calendar features, host city, temperature and season."""
    weather = star.dim_weather.select(
        "event_date", F.col("city").alias("home_city"), "avg_temp_c"
    )
    games = (
        star.with_venue()
        .groupBy("event_date", "home_city")
        .agg(F.sum("num_tickets").cast("double").alias("tickets_sold"))
    )
    return games.join(weather, ["event_date", "home_city"], "left").select(
        "event_date",
        "home_city",
        iso_weekday("event_date").alias("weekday"),
        F.month("event_date").cast("int").alias("month"),
        "avg_temp_c",
        F.col("avg_temp_c").isNull().cast("double").alias("temp_missing"),
        season_label("event_date").alias("season"),
        "tickets_sold",
        F.log1p(F.greatest(F.col("tickets_sold"), F.lit(0.0))).alias("log_tickets"),
    )


DEFAULT_REG_PARAM = 1.0


def demand_pipeline(reg_param: float = DEFAULT_REG_PARAM) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="home_city", outputCol="city_idx", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["weekday", "month", "city_idx"],
                outputCols=["weekday_vec", "month_vec", "city_vec"],
                handleInvalid="keep",
            ),
            Imputer(inputCols=["avg_temp_c"], outputCols=["temp_filled"], strategy="mean"),
            VectorAssembler(
                inputCols=["weekday_vec", "month_vec", "city_vec", "temp_filled", "temp_missing"],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features",
                labelCol="log_tickets",
                predictionCol="log_prediction",
                regParam=reg_param,
                solver="normal",
            ),
        ]
    )


def split_by_season(games: DataFrame) -> DataFrame:
    """Mark the latest season's games ``test`` and the others ``train``.

    With a single season there is nothing to hold out, and every game trains the model.
    """
    latest = games.select(F.max("season")).scalar()
    seasons = games.select(F.count_distinct("season")).scalar()
    return games.withColumn(
        "split",
        F.when((seasons > 1) & (F.col("season") == latest), F.lit("test")).otherwise(F.lit("train")),
    )


def fit_demand_model(games: DataFrame, reg_param: float = DEFAULT_REG_PARAM) -> PipelineModel:
    """Fit the pipeline on the training games of a split frame."""
    return demand_pipeline(reg_param).fit(games.where(F.col("split") == "train"))


def event_demand_model(star: Sales, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Predicted against actual tickets for every game, with its train/test split."""
    games = split_by_season(game_features(star)).cache()
    model = fit_demand_model(games, reg_param)
    scored = model.transform(games).withColumn("predicted_tickets", F.expm1("log_prediction"))
    return scored.select(
        "event_date",
        "home_city",
        "weekday",
        "month",
        "avg_temp_c",
        "season",
        "split",
        "tickets_sold",
        "predicted_tickets",
    )


def demand_model_metrics(predictions: DataFrame) -> dict[str, float]:
    """RMSE, MAE and R² of the held-out games, and the RMSE of predicting the training mean."""
    test = predictions.where(F.col("split") == "test")
    mean = predictions.where(F.col("split") == "train").select(F.avg("tickets_sold")).first()[0]
    baseline = test.withColumn("baseline", F.lit(mean))
    out = {}
    for metric in ("rmse", "mae", "r2"):
        ev = RegressionEvaluator(
            labelCol="tickets_sold", predictionCol="predicted_tickets", metricName=metric
        )
        out[metric] = ev.evaluate(test)
    out["baseline_rmse"] = RegressionEvaluator(
        labelCol="tickets_sold", predictionCol="baseline", metricName="rmse"
    ).evaluate(baseline)
    return out
