import datetime as dt

from pyspark.sql import functions as F

from telemark.plans.common import telemetry_events
from telemark.plans.tables import anomaly_flag_model


def test_held_out_accuracy_and_recall(spark, sf001):
    scored = anomaly_flag_model(spark, sf001)
    held = (telemetry_events(spark, sf001, envelope=True)
            .where((F.col("kafka_timestamp") >= F.lit(dt.datetime(2026, 10, 24)))
                   & F.col("model_metadata.is_anomaly_simulated").isNotNull()
                   & F.col("model_metadata.latency_ms").isNotNull())
            .select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
                    F.col("model_metadata.is_anomaly_simulated").alias("y"))
            .dropDuplicates(["partition", "offset"]))
    r = (held.join(scored, ["partition", "offset"])
         .agg(F.avg((F.col("y") == F.col("predicted")).cast("double")).alias("acc"),
              (F.sum((F.col("y") & F.col("predicted")).cast("int")) / F.sum(F.col("y").cast("int"))).alias("recall"),
              F.min("score").alias("lo"), F.max("score").alias("hi")).first())
    assert r.acc >= 0.98 and r.recall >= 0.90
    assert 0.0 <= r.lo and r.hi <= 1.0
    assert scored.count() == scored.select("partition", "offset").distinct().count()
