"""Jobs fitting and applying fraud models to recorded transactions."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.operators.model import (
    DEFAULT_SEED, fit_forest, has_both_labels, load_model, save_model, threshold_report, training_summary,
)
from txsentry.operators.scoring import NO_MODEL_SCORER, PythonModelScorer, SparkModelScorer
from txsentry.operators.stand_in import StandInForestClassifier
from txsentry.plans.records import transactions
from txsentry.sources.sinks import HadoopFs
from txsentry.sources.tables import TX_RECORDS, spread, table_path
from txsentry.workspace import application_folder


DEFAULT_SPLIT = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)


def fit_and_save(spark: SparkSession, tables_dir: str, model_path: str, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit the forest, save it with its encodings and load it back."""
    save_model(fit_forest(transactions(spark, tables_dir), seed), model_path)
    return load_model(model_path)


def trained_model(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> PipelineModel:
    """This application's fraud model for ``tables_dir``: loaded if saved, else fitted and saved first.

    A model belongs to the files it was fitted on, so a changed table gets a new one.
    """
    stamps = HadoopFs(spark, table_path(tables_dir, TX_RECORDS)).stamps()
    fitted_on = hashlib.sha1(json.dumps(stamps, sort_keys=True).encode("utf-8")).hexdigest()
    folder = f"{application_folder(spark, f'fraud_model_seed{seed}', tables_dir)}/{fitted_on}"
    files = HadoopFs(spark, folder)
    saved = [name for name in files.children() if name.startswith("saved-")]
    if saved:
        return load_model(f"{folder}/{saved[0].replace('saved-', 'model-')}")
    name = uuid.uuid4().hex
    model = fit_and_save(spark, tables_dir, f"{folder}/model-{name}", seed)
    files.write_text(f"saved-{name}", "")  # last, so that a half-saved model is never loaded
    return model


def validate_fraud_model(spark: SparkSession, tables_dir: str, split_at: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Fit the forest on labelled transactions before ``split_at`` and test it on the later ones, at 101 thresholds.

    Without both labels before ``split_at`` there is no model and every score is 0.0.
    """
    labelled = transactions(spark, tables_dir).filter(F.col("upstream_is_fraud").isNotNull())
    earlier, later = (labelled.filter(F.col("timestamp") < F.lit(split_at)),
                      labelled.filter(F.col("timestamp") >= F.lit(split_at)))
    scorer = SparkModelScorer(fit_forest(earlier)) if has_both_labels(earlier) else NO_MODEL_SCORER
    return threshold_report(scorer.score(later).select("fraud_score", F.col("upstream_is_fraud").alias("is_fraud")))


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload the random forest; report rows used, positives and training AUC."""
    return training_summary(trained_model(spark, tables_dir), transactions(spark, tables_dir))


def score_trained_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every transaction with the forest train_fraud_model saved; 0.0 for unscorable rows."""
    model = trained_model(spark, tables_dir)
    return SparkModelScorer(model).score(transactions(spark, tables_dir)).select(
        "arrival_seq", "transaction_id", "fraud_score")


def score_python_model(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Score every transaction with a Python classifier in Arrow batches, 0.0 fallback.

    Without a model given, the NumPy form of the stand-in forest is used.
    """
    scorer = PythonModelScorer(model if model is not None else StandInForestClassifier())
    return scorer.score(spread(transactions(spark, tables_dir))).select(
        "arrival_seq", "transaction_id", "fraud_score", "score_status")
