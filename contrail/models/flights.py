"""Two flight models trained with Spark MLlib on the whole flights table.

Rows are split into training and held-out sets by a hash of the record, so
the split does not depend on partitioning and copies of a record stay on one
side.  Both models are scored back onto every flight row.

The cancellation model uses only categorical inputs.  Rows with the same
inputs are therefore folded into two weighted rows (cancelled and not) before
training; the weighted log-likelihood is exactly that of the raw rows, and the
training set shrinks from the number of flights to the number of distinct
input combinations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources import stored
from contrail.sources.stored import ONTIME_NAMES

HELD_OUT_PERCENT = 20
ID_COLUMNS = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def split_of(columns: list[str]) -> Column:
    """'train' or 'test' from a hash of the record; about 20% are held out."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _categorical(names: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode string columns; unseen values get their own slot."""
    # One indexer for all columns: its fit is a single pass over the data.
    indexer = StringIndexer(inputCols=names, outputCols=[f"{n}_idx" for n in names],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{n}_idx" for n in names],
                            outputCols=[f"{n}_vec" for n in names], handleInvalid="keep")
    return [indexer, encoder], [f"{n}_vec" for n in names]


# --------------------------------------------------------------------------- cancellation risk

CANCEL_INPUTS = ["f_carrier", "f_origin", "f_dest", "f_month", "f_weekday", "f_hour"]


def cancel_features(flights: DataFrame) -> DataFrame:
    """The categorical inputs of the models, as strings (carrier, airports, month, weekday, hour)."""
    return flights.select(
        "*",
        F.col("UniqueCarrier").alias("f_carrier"), F.col("Origin").alias("f_origin"),
        F.col("Dest").alias("f_dest"), F.col("Month").cast("string").alias("f_month"),
        F.col("DayOfWeek").cast("string").alias("f_weekday"),
        F.floor(F.col("CRSDepTime") / 100).cast("string").alias("f_hour"))


def fit_cancellation_model(flights: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Logistic regression of Cancelled on carrier, airports, month, weekday and hour."""
    rows = cancel_features(flights).where(F.col("Cancelled").isNotNull())
    rows = rows.where(split_of(ONTIME_NAMES) == "train")
    folded = rows.groupBy(*CANCEL_INPUTS).agg(
        F.sum("Cancelled").cast("double").alias("n_yes"),
        (F.count(F.lit(1)) - F.sum("Cancelled")).cast("double").alias("n_no"))
    weighted = (folded.select(*CANCEL_INPUTS, F.lit(1.0).alias("label"), F.col("n_yes").alias("weight"))
                .unionByName(folded.select(*CANCEL_INPUTS, F.lit(0.0).alias("label"),
                                           F.col("n_no").alias("weight")))
                .where(F.col("weight") > 0))
    stages, vectors = _categorical(CANCEL_INPUTS)
    assembler = VectorAssembler(inputCols=vectors, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=reg, maxIter=100)
    return Pipeline(stages=stages + [assembler, model]).fit(weighted)


def score_cancellations(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Every flight with its cancellation probability ``p_cancel``."""
    scored = model.transform(cancel_features(flights))
    return scored.select(*ID_COLUMNS, "Cancelled", split_of(ONTIME_NAMES).alias("split"),
                         vector_to_array("probability")[1].alias("p_cancel"))


def cancellation_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out flights."""
    held = scored.where((F.col("split") == "test") & F.col("Cancelled").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(held.select("p_cancel", F.col("Cancelled").cast("double").alias("label")))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cancellation model and score every flight."""
    flights = stored.ontime(spark, data_dir)
    return score_cancellations(fit_cancellation_model(flights), flights)


# --------------------------------------------------------------------------- arrival delay

DELAY_CATEGORIES = CANCEL_INPUTS
DELAY_NUMBERS = ["DepDelay", "CRSElapsedTime", "Distance"]


def fit_arrival_delay_model(flights: DataFrame, reg: float = 0.1) -> PipelineModel:
    """Linear regression of ArrDelay on departure delay, schedule, carrier and route."""
    rows = cancel_features(flights).where(split_of(ONTIME_NAMES) == "train")
    rows = rows.where(F.col("ArrDelay").isNotNull())
    for c in DELAY_NUMBERS:
        rows = rows.where(F.col(c).isNotNull())
    stages, vectors = _categorical(DELAY_CATEGORIES)
    # Training rows have every input; when scoring, a missing input becomes
    # NaN in the features and the prediction is turned into null below.
    assembler = VectorAssembler(inputCols=vectors + DELAY_NUMBERS, outputCol="features",
                                handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="ArrDelay", regParam=reg,
                             elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=stages + [assembler, model]).fit(rows)


def score_arrival_delays(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Every flight with ``predicted_arr_delay`` (null when an input is missing)."""
    scored = model.transform(cancel_features(flights))
    prediction = F.when(~F.isnan("prediction"), F.col("prediction"))
    return scored.select(*ID_COLUMNS, "ArrDelay", split_of(ONTIME_NAMES).alias("split"),
                         prediction.alias("predicted_arr_delay"))


def arrival_delay_rmse(scored: DataFrame) -> tuple[float, float]:
    """Held-out root mean squared error of the model and of predicting the mean."""
    held = scored.where((F.col("split") == "test") & F.col("ArrDelay").isNotNull()
                        & F.col("predicted_arr_delay").isNotNull())
    rmse = RegressionEvaluator(predictionCol="predicted_arr_delay", labelCol="ArrDelay",
                               metricName="rmse").evaluate(held)
    stats = held.agg(F.stddev_pop("ArrDelay")).first()[0]
    return rmse, float(stats)


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the arrival-delay model and score every flight."""
    flights = stored.ontime(spark, data_dir)
    return score_arrival_delays(fit_arrival_delay_model(flights), flights)
