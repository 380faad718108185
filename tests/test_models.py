"""Model scoring: Python models in Arrow batches, and the MLlib forest."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.rows import record, records_frame
from txsentry.operators.model import fit_forest, load_model, save_model, training_summary
from txsentry.operators.scoring import PythonModelScorer, SparkModelScorer, StandInForest
from txsentry.operators.screening import records_as_transactions
from txsentry.plans import model as model_jobs
from txsentry.plans import records


def test_python_model_matches_stand_in_expression(spark):
    folder = tables_dir("sf0.001")
    python = {r.arrival_seq: (r.fraud_score, r.score_status) for r in
              model_jobs.score_python_model(spark, folder).collect()}
    expression = {r.arrival_seq: (r.fraud_score, r.score_status) for r in
                  records.score_fallback(spark, folder).collect()}
    assert python.keys() == expression.keys()
    for seq, (score, status) in expression.items():
        assert python[seq][1] == status
        assert python[seq][0] == pytest.approx(score, abs=1e-12)


class Failing:
    def predict_proba(self, features):
        raise ValueError("made up failure for the test")


def test_failing_python_model_falls_back_to_zero(spark):
    base = records_as_transactions(records_frame(spark, [record(1), record(2, currency="GBP")]))
    rows = {r.arrival_seq: (r.fraud_score, r.score_status) for r in PythonModelScorer(Failing()).score(base).collect()}
    assert rows[1] == (0.0, "model_error")
    assert rows[2] == (0.0, "unknown_category")


@pytest.fixture(scope="module")
def trained(spark):
    import tempfile
    folder = tables_dir("sf0.01")
    transactions = records.transactions(spark, folder)
    model = fit_forest(transactions)
    path = f"{tempfile.mkdtemp(prefix='txsentry-model-')}/model"
    save_model(model, path)
    return transactions, model, load_model(path)


def test_training_summary_reaches_auc(trained):
    transactions, model, _ = trained
    row = training_summary(model, transactions).collect()[0]
    assert row.rows_used > 0 and 0 < row.positives < row.rows_used
    assert row.training_auc >= 0.8


def test_reloaded_model_scores_identically(trained):
    transactions, model, reloaded = trained
    a = SparkModelScorer(model).score(transactions).select("arrival_seq", "transaction_id", F.col("fraud_score").alias("a"))
    b = SparkModelScorer(reloaded).score(transactions).select("arrival_seq", "transaction_id", F.col("fraud_score").alias("b"))
    assert a.exceptAll(b.withColumnRenamed("b", "a")).count() == 0


def test_trained_scores_are_probabilities_with_fallback(trained):
    transactions, _, reloaded = trained
    scored = SparkModelScorer(reloaded).score(transactions)
    assert scored.count() == transactions.count()
    assert scored.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert scored.filter((F.col("score_status") != "scored") & (F.col("fraud_score") != 0.0)).count() == 0


def test_trained_model_scores_stream_like_batch(spark, trained, scratch):
    transactions, _, reloaded = trained
    source = f"{scratch}/records"
    transactions.write.parquet(source)
    stream = spark.readStream.schema(transactions.schema).parquet(source)
    query = (SparkModelScorer(reloaded).score(stream).select("arrival_seq", "transaction_id", "fraud_score")
             .writeStream.format("memory").queryName("trained_scores").trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = spark.table("trained_scores")
    batch = SparkModelScorer(reloaded).score(transactions).select("arrival_seq", "transaction_id", "fraud_score")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stand_in_scores_are_sixtieths(spark):
    scored = StandInForest().score(records.transactions(spark, tables_dir("sf0.001")))
    values = [r.fraud_score for r in scored.filter("score_status = 'scored'").collect()]
    # The lowest leaves sum to 250 and the highest to 2800 thousandths.
    assert values and all(abs(v * 60 - round(v * 60)) < 1e-9 for v in values)
    assert all(250 / 3000 - 1e-12 <= v <= 2800 / 3000 + 1e-12 for v in values)
    assert np.isfinite(values).all()


def test_refit_with_same_seed_gives_same_model(spark, trained):
    transactions, model, _ = trained
    again = fit_forest(transactions)
    a = SparkModelScorer(model).score(transactions).select("arrival_seq", "transaction_id", "fraud_score")
    b = SparkModelScorer(again).score(transactions).select("arrival_seq", "transaction_id", "fraud_score")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
