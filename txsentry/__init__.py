"""txsentry: payment-transaction screening on Apache Spark.

Decode a transaction topic or read recorded transactions, test every
transaction against the fraud rules F1 to F7, score it with a model,
decide, and derive feeds, alerts, counters, reports and user profiles.
Every operation is a DataFrame transformation, so the same code runs in
batch jobs and in Structured Streaming micro-batches.
"""

__all__ = []
