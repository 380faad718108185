"""Fitting, saving and loading the random-forest fraud model with Spark ML.

The model is a ``PipelineModel``: three fixed-vocabulary indexers (the
category encodings travel with the model), an assembler of the six features
in model order, and a random forest. Training and scoring run in the JVM on
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import CURRENCIES, MERCHANT_CATEGORIES, TRANSACTION_TYPES, sorted_vocabulary
from txsentry.functions.scoring import CODE_COLUMNS, features_array, scorable, with_codes

DEFAULT_SEED = 20260301
INDEXED = (("currency", "currency_enc", CURRENCIES),
           ("transaction_type", "type_enc", TRANSACTION_TYPES),
           ("merchant_category", "category_enc", MERCHANT_CATEGORIES))


def model_input_columns(df: DataFrame) -> DataFrame:
    """Inputs the pipeline reads; numeric features with NaN for missing values."""
    return df.withColumns({
        "_m_amount": F.coalesce(F.col("amount"), F.lit(float("nan"))),
        "_m_latitude": F.coalesce(F.col("latitude"), F.lit(float("nan"))),
        "_m_longitude": F.coalesce(F.col("longitude"), F.lit(float("nan"))),
    })


def forest_pipeline(seed: int = DEFAULT_SEED, num_trees: int = 20, max_depth: int = 8) -> Pipeline:
    indexers = [StringIndexerModel.from_arrays_of_labels(
        [list(sorted_vocabulary(vocab))], inputCols=[src], outputCols=[dst], handleInvalid="keep")
        for src, dst, vocab in INDEXED]
    assembler = VectorAssembler(
        inputCols=["_m_amount", "_m_latitude", "_m_longitude", "currency_enc", "type_enc", "category_enc"],
        outputCol="features_vec", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, probabilityCol="probability")
    return Pipeline(stages=[*indexers, assembler, forest])


def training_rows(transactions: DataFrame) -> DataFrame:
    """Rows with an upstream label and usable features; copies each count."""
    coded = with_codes(transactions)
    return (coded.filter(F.col("upstream_is_fraud").isNotNull() & scorable())
            .drop(*CODE_COLUMNS)
            .withColumn("label", F.col("upstream_is_fraud").cast("double")))


def fit_forest(transactions: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit the forest on the labelled, scorable rows."""
    return forest_pipeline(seed).fit(model_input_columns(training_rows(transactions)))


def class_one_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(model_input_columns(df)).withColumn(
        "probability_1", F.get(vector_to_array(F.col("probability")), 1))


def training_summary(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """rows_used, positives and the training AUC of the class-1 probability.

    The AUC comes from Spark's distributed evaluator with no binning, so it
    is exact.
    """
    rows = training_rows(transactions)
    scored = class_one_probability(model, rows)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_1", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    auc = evaluator.evaluate(scored.select("probability_1", "label"))
    counts = rows.agg(F.count(F.lit(1)).alias("rows_used"),
                      F.count_if(F.col("label") == 1.0).alias("positives"))
    return counts.withColumn("training_auc", F.lit(float(auc)))


def has_both_labels(transactions: DataFrame) -> bool:
    return training_rows(transactions).select("label").distinct().count() == 2


def threshold_report(scored: DataFrame) -> DataFrame:
    """Flagged and caught rows, precision and recall at the thresholds 0.00 to 1.00, and the area under the ROC curve.

    ``scored`` has ``fraud_score`` and the boolean ``is_fraud``. A row is
    flagged when its score is above the threshold. Rows are first counted by
    score and label and checkpointed, so they are scored once.
    """
    counts = (scored.groupBy("fraud_score", F.col("is_fraud").cast("double").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint())
    frauds = F.coalesce(F.sum(F.col("n") * F.col("label")), F.lit(0)).cast("long")
    rows = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    total, positives = counts.agg(rows, frauds).first()
    auc = None
    if 0 < positives < total:
        auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label", weightCol="n",
                                            metricName="areaUnderROC", numBins=0).evaluate(counts)
    thresholds = F.sequence(F.lit(0), F.lit(100))
    passed = F.filter(thresholds, lambda percent: percent / F.lit(100.0) < F.col("fraud_score"))
    by_threshold = (counts.select(F.explode(passed).alias("threshold_pct"), "n", "label")
                    .groupBy("threshold_pct").agg(rows.alias("flagged"), frauds.alias("caught")))
    every = scored.sparkSession.range(1).select(F.explode(thresholds).alias("threshold_pct"))
    return (every.join(by_threshold, "threshold_pct", "left").fillna(0, ["flagged", "caught"])
            .select("threshold_pct", F.lit(total).cast("long").alias("held_out_rows"),
                    F.lit(positives).cast("long").alias("held_out_frauds"), "flagged", "caught",
                    F.try_divide(F.col("caught").cast("double"), F.col("flagged")).alias("precision"),
                    F.try_divide(F.col("caught").cast("double"), F.lit(positives)).alias("recall"),
                    F.lit(auc).cast("double").alias("auc")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def assembled_features(transactions: DataFrame) -> DataFrame:
    """The six features in model order as an array, NULL when unusable."""
    return with_codes(transactions).withColumn("features", features_array()).drop(*CODE_COLUMNS)
