"""Event ingestion: bus envelopes to per-type Parquet snapshots, a quarantine and a CSV mirror.

Three file-sink queries share one stream definition: valid events per type,
invalid messages with their reasons, and a CSV copy (with header) of the
valid events.  The file sink records committed files in its own log and the
query checkpoints its source offsets, so a stopped and restarted run neither
loses nor repeats a message.  Every micro-batch is stamped with one
``ingested_at`` time, which identifies it as a snapshot batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.sources import bus
from reelkit.streaming.compaction import stored_events
from reelkit.streaming.sources import run_until_caught_up

FLUSH_ROWS = 1000
_COUNTED = "topic string, event_type string"


def validated(envelopes: DataFrame) -> DataFrame:
    """Schema-typed messages with the stored columns: type, position, times, raw JSON, reasons, ``valid``."""
    v = bus.with_validation(envelopes, dedupe=False)
    return v.select(
        "event_type", "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        F.current_timestamp().alias("ingested_at"), F.col("payload").alias("value"), "reasons", "valid",
    )


def _sink(df: DataFrame, fmt: str, path: str, checkpoint: str, every: str | None, **options) -> object:
    writer = (
        df.writeStream.format(fmt).partitionBy("event_type").option("path", path)
        .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", FLUSH_ROWS)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    if every is None:
        return run_until_caught_up(writer)
    return writer.trigger(processingTime=every).start()


def ingest(spark: SparkSession, envelopes: DataFrame, root: str, every: str | None = None, csv_mirror: bool = True):
    """Run the ingestion queries into ``root`` (``valid/``, ``quarantine/``, ``csv/``, ``_checkpoints/``).

    With ``every`` (for example ``"60 seconds"``) the queries keep running on
    that timer and are returned; without it they process what is available
    and stop.  Files hold at most ``FLUSH_ROWS`` events.
    """
    root = root.rstrip("/")
    v = validated(envelopes)
    good = v.filter("valid").drop("reasons", "valid")
    bad = v.filter(~F.col("valid")).drop("valid")
    queries = [
        _sink(good, "parquet", f"{root}/valid", f"{root}/_checkpoints/valid", every, compression="snappy"),
        _sink(bad, "parquet", f"{root}/quarantine", f"{root}/_checkpoints/quarantine", every),
    ]
    if csv_mirror:
        queries.append(_sink(good, "csv", f"{root}/csv", f"{root}/_checkpoints/csv", every, header="true"))
    return queries


def ingest_counts_from(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid message counts per schema type from the stored tables (zeros included)."""
    root = root.rstrip("/")
    valid = stored_events(spark, root).groupBy("event_type").agg(F.count(F.lit(1)).alias("valid"))
    quarantine = spark.read.schema(_COUNTED).parquet(f"{root}/quarantine")
    invalid = quarantine.groupBy("event_type").agg(F.count(F.lit(1)).alias("invalid"))
    types = spark.createDataFrame([(t,) for t in bus.SCHEMA_TYPES], "event_type string")
    return types.join(valid, "event_type", "left").join(invalid, "event_type", "left").fillna(0, ["valid", "invalid"])


def recent_snapshots(spark: SparkSession, root: str, event_type: str = "rate", n: int | None = 10) -> DataFrame:
    """The events of the newest ``n`` ingested batches of one type (all batches when ``n`` is None)."""
    snaps = stored_events(spark, root).drop("file").filter(F.col("event_type") == event_type)
    if n is None:
        return snaps
    batches = snaps.select("ingested_at").distinct()
    newest = batches.orderBy(F.col("ingested_at").desc()).limit(n)
    return snaps.join(F.broadcast(newest), "ingested_at", "left_semi")
