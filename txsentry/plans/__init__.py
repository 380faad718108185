"""Jobs: each reads the input tables of a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
table per input (tx_messages, tx_records, user_profiles, alert_log,
fraud_types). Jobs that also write outputs keep them under the shared
``spark.checkpoint.dir`` folder.
"""
