"""Scoring transactions with a fraud model, behind a 0.0 fallback.

A scorer adds two columns to a DataFrame of transactions: ``fraud_score``, a
probability in [0, 1] that is never NULL, and ``score_status``, which says
why a row scored 0.0 when it could not be scored. Rules still apply to such
rows. Scorers work on batch and streaming DataFrames.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any, Protocol, Tuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import NO_MODEL, SCORED
from txsentry.functions.scoring import CODE_COLUMNS, scorable, score_status, stand_in_forest_score, with_codes


# One Arrow batch of the six model features, in model order.
FeatureBatch = Tuple[pd.Series, pd.Series, pd.Series, pd.Series, pd.Series, pd.Series]


class Scorer(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_score`` and ``score_status`` to ``df``."""


class StandInForest:
    """The fixed three-tree forest standing in for the fraud model; pure expressions."""

    def score(self, df: DataFrame) -> DataFrame:
        coded = with_codes(df)
        return coded.select(*[F.col(c) for c in df.columns], stand_in_forest_score().alias("fraud_score"),
                            score_status().alias("score_status"))


class NoModel:
    """No model: every row scores 0.0 with status 'no_model', so only rules flag."""

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"fraud_score": F.lit(0.0), "score_status": F.lit(NO_MODEL)})


class PythonModelScorer:
    """Score with any Python classifier exposing ``predict_proba``.

    The model travels with the function to the executors and is called once
    per Arrow batch (``spark.sql.execution.arrow.maxRecordsPerBatch`` rows),
    with the six features in model order; its class must be importable there
    (models defined in this package are shipped by value). Rows with a
    missing, non-finite or unknown feature never reach the model and score
    0.0; a batch the model fails on scores 0.0 with status 'model_error'.
    """

    def __init__(self, model: Any) -> None:
        self.model = model

    def score(self, df: DataFrame) -> DataFrame:
        import numpy as np

        model = self.model
        module = sys.modules.get(type(model).__module__)
        if module is not None and module.__name__.startswith("txsentry."):
            cloudpickle.register_pickle_by_value(module)

        def predict_batches(batches: Iterator[FeatureBatch]) -> Iterator[pd.DataFrame]:
            for amount, lat, lon, cur, typ, cat in batches:
                features = np.column_stack([
                    amount.to_numpy(dtype=float, na_value=np.nan), lat.to_numpy(dtype=float, na_value=np.nan),
                    lon.to_numpy(dtype=float, na_value=np.nan), cur.to_numpy(dtype=float, na_value=np.nan),
                    typ.to_numpy(dtype=float, na_value=np.nan), cat.to_numpy(dtype=float, na_value=np.nan)])
                usable = np.isfinite(features).all(axis=1)
                probability, ok = np.zeros(len(features)), np.ones(len(features), bool)
                waiting = [np.flatnonzero(usable)] if usable.any() else []
                while waiting:
                    rows = waiting.pop()
                    try:
                        probability[rows] = np.asarray(model.predict_proba(features[rows]))[:, 1]
                    except Exception:
                        # Halve the rows until those that fail stand alone.
                        if len(rows) == 1:
                            ok[rows] = False
                        else:
                            waiting += np.array_split(rows, 2)
                yield pd.DataFrame({"p": probability, "ok": ok})

        predict = F.pandas_udf(predict_batches, "struct<p: double, ok: boolean>")

        coded = with_codes(df)
        scored = coded.withColumn("_model", F.when(scorable(), predict(
            F.col("amount"), F.col("latitude"), F.col("longitude"), *[F.col(c) for c in CODE_COLUMNS])))
        status = score_status()
        return scored.select(
            *[F.col(c) for c in df.columns],
            F.coalesce(F.col("_model.p"), F.lit(0.0)).alias("fraud_score"),
            F.when((status == SCORED) & ~F.col("_model.ok"), F.lit("model_error")).otherwise(status)
            .alias("score_status"))


class SparkModelScorer:
    """Score with a fitted ``PipelineModel`` from :mod:`txsentry.operators.model`.

    The model runs in the JVM; the class-1 probability is taken for scorable
    rows and 0.0 for the rest.
    """

    def __init__(self, pipeline_model: Any) -> None:
        self.pipeline_model = pipeline_model

    def score(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        from txsentry.operators.model import model_input_columns

        original = df.columns
        scored = with_codes(self.pipeline_model.transform(model_input_columns(df)).drop(*CODE_COLUMNS))
        probability = F.get(vector_to_array(F.col("probability")), 1)
        return scored.select(
            *[F.col(c) for c in original],
            F.when(scorable(), probability).otherwise(F.lit(0.0)).alias("fraud_score"),
            score_status().alias("score_status"))


STAND_IN_FOREST = StandInForest()
NO_MODEL_SCORER = NoModel()
