"""What an hourly token quota per application would have refused."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from telemark.functions.events import hour_start

QUOTA = 10_000
_COLUMNS = ("app_id string, hour_start timestamp, requests bigint, refused bigint, accepted_tokens bigint, refused_tokens bigint, "
            "first_refused_at timestamp")


def _replay(quota: int):
    """Take each hour's requests in order; only the hour's running totals are held."""
    names = [c.split()[0] for c in _COLUMNS.split(", ")]

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hour, done = None, []
        requests = refused = accepted_tokens = refused_tokens = first = None
        for batch in batches:
            for app_id, start, at, size in zip(batch["app_id"], batch["hour_start"], batch["event_timestamp"], batch["size"]):
                if hour != (app_id, start):
                    if refused:
                        done.append((*hour, requests, refused, accepted_tokens, refused_tokens, first))
                    hour, requests, refused, accepted_tokens, refused_tokens, first = (app_id, start), 0, 0, 0, 0, None
                requests += 1
                if accepted_tokens + size <= quota:
                    accepted_tokens += size
                else:
                    refused, refused_tokens, first = refused + 1, refused_tokens + size, first or at
            yield pd.DataFrame(done, columns=names)
            done = []
        if refused:
            yield pd.DataFrame([(*hour, requests, refused, accepted_tokens, refused_tokens, first)], columns=names)

    return replay


def quota_trial(events: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Hours in which an application's requests would have met its token quota.

    Each UTC hour of event time starts with the full quota. Requests are taken in order of
    event time, ties by their place in the topic; one that is larger than what is left is
    refused and uses nothing. ``events`` carry their envelope. Missing and negative token
    counts are 0; events without time or application take no part.

    Each decision depends on those before it, so one task reads an hour of an application
    in order. Only hours that ask for more than the quota are read that way.
    """
    side = lambda c: F.greatest(F.coalesce(F.col(f"model_metadata.{c}"), F.lit(0)), F.lit(0))
    requests = (events.where(F.col("event_timestamp").isNotNull() & F.col("app_id").isNotNull())
                .select("app_id", hour_start(F.col("event_timestamp")).alias("hour_start"), "event_timestamp", "kafka_topic", "kafka_partition",
                        "kafka_offset", (side("prompt_tokens") + side("completion_tokens")).alias("size")))
    hour = ["app_id", "hour_start"]
    asked_more = requests.groupBy(*hour).agg(F.sum(F.col("size").cast("decimal(38,0)")).alias("asked")).where(F.col("asked") > quota).select(*hour)
    return (requests.join(asked_more, hour, "left_semi").repartition(*hour)
            .sortWithinPartitions(*hour, "event_timestamp", "kafka_topic", "kafka_partition", "kafka_offset")
            .select(*hour, "event_timestamp", "size").mapInPandas(_replay(quota), _COLUMNS))
