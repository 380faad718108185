"""Alert entries kept by the operator store, decoded as the report page reads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.jsontext import IS_EMPTY, IS_MALFORMED, decode_json
from txsentry.functions.timeutil import utc_timestamp_from_text
from txsentry.schema import ALERT_PAYLOAD_FIELDS
from txsentry.sources.append_log import AppendLog

ALERT_ENTRY_COLUMNS = ("entry_id", "pushed_at", "alert_id", "user_id", "amount", "currency",
                       "fraud_type", "fraud_score", "country", "timestamp", "latency_ms")
LOG_ENTRY = "entry_id bigint, pushed_at timestamp, payload string"


def alert_payload() -> Column:
    """An alert row as the JSON text of a log entry: times in UTC without a zone, NaN and infinite numbers left out."""
    fields = [F.when(~F.isnan(f.name) & (F.abs(F.col(f.name)) != float("inf")), F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in ALERT_PAYLOAD_FIELDS.fields]
    return F.to_json(F.struct(*fields), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"})


def decode_alert_entries(log: DataFrame) -> DataFrame:
    """Typed alerts, one per valid entry; entries that are not valid alerts are skipped.

    A payload must be a JSON object whose present fields all have the right
    JSON type. Missing keys or null give NULL; text is kept exactly. The
    timestamp text has no zone and is read as UTC. Entries pushed twice stay
    twice under their own entry_id.
    """
    decoded = decode_json(log, F.col("payload"), ALERT_PAYLOAD_FIELDS, keep=("entry_id", "pushed_at"))
    return (decoded.filter(~F.col(IS_MALFORMED) & ~F.col(IS_EMPTY))
            .withColumn("timestamp", utc_timestamp_from_text("timestamp"))
            .select(*ALERT_ENTRY_COLUMNS))


class AlertLog:
    """The stored alert log and what has been pushed onto it since, which is kept under ``root``.

    A push writes the new alerts only. It is named after the micro-batches whose alerts it has, so a
    repeated one adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame) -> None:
        self.stored = stored.select("entry_id", "pushed_at", "payload")
        self.log = AppendLog(spark, root)

    def pushed(self) -> dict[str, int]:
        """The last micro-batch pushed from each source of alerts."""
        return {entry["info"]["source"]: entry["info"]["last"] for entry in self.log.entries()}

    def push(self, alerts: DataFrame, source: str, after: int, last: int) -> bool:
        """Push the alerts of the micro-batches ``after`` + 1 to ``last`` of a source; False if that was done before."""
        newest = self.stored.agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0]
        entries = alerts.select(F.current_timestamp().alias("pushed_at"), alert_payload().alias("payload"))
        return self.log.append(f"{source}-{after + 1}-{last}", entries, number="entry_id", first=newest + 1,
                               info={"source": source, "last": last})

    def read(self) -> DataFrame:
        """Every entry, in the stored log's form."""
        return self.stored.unionByName(self.log.read(LOG_ENTRY))
