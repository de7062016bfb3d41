"""What tokens cost, at the price that held when each request was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def price_days(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Each price on the UTC days (model_name, day) on which it can apply.

    A price holds from ``effective_from`` until the model's next one. Of prices
    with the same start the one with the largest ``price_id`` counts. A day has the
    prices that start on it and the one that held before; so there are never more
    rows than prices and days, however far they lie apart.
    """
    price = F.struct("price_id", "prompt_price", "completion_price")
    current = prices.groupBy("model_name", "effective_from").agg(F.max_by(price, "price_id").alias("price"))
    until = F.lead("effective_from").over(Window.partitionBy("model_name").orderBy("effective_from"))
    held = current.select("model_name", F.struct("effective_from", until.alias("until"), "price.prompt_price", "price.completion_price").alias("held"))
    started = held.select("model_name", F.col("held.effective_from").alias("at"), "held")
    opened = days.select("model_name", F.to_timestamp("day").alias("at"), F.lit(None).cast(held.schema["held"].dataType).alias("held"))
    # A price that starts at midnight is among the day's own, so the day's opening comes first.
    earlier = Window.partitionBy("model_name").orderBy("at", F.col("held").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = (started.union(opened).withColumn("before", F.last("held", ignorenulls=True).over(earlier))
               .where("held is null and before is not null").select("model_name", "at", F.col("before").alias("held")))
    return started.union(carried).select("model_name", F.to_date("at").alias("day"), "held.*")


def token_cost_by_app(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Requests, unpriced requests and cost in US dollars per UTC day and application.

    A missing amount or price adds nothing to a cost; a request without any
    price is counted as unpriced.
    """
    model = F.col("model_metadata")
    requests = events.where(F.col("event_timestamp").isNotNull()).select(
        F.to_date("event_timestamp").alias("day"), "app_id", "event_timestamp", model["model_name"].alias("model_name"),
        model["prompt_tokens"].alias("prompt_tokens"), model["completion_tokens"].alias("completion_tokens"))
    # Requests of one moment share a price, so they are summed before the join. They are read
    # twice, for their days and for their costs; the checkpoint saves parsing them again.
    summed = requests.groupBy("day", "app_id", "model_name", "event_timestamp").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens")).checkpoint().alias("r")
    held = price_days(prices, summed.where("model_name is not null").select("model_name", "day").distinct()).alias("p")
    priced = summed.join(held, (F.col("r.model_name") == F.col("p.model_name")) & (F.col("r.day") == F.col("p.day"))
                         & (F.col("effective_from") <= F.col("event_timestamp"))
                         & (F.col("until").isNull() | (F.col("event_timestamp") < F.col("until"))), "left")
    cost = sum(F.coalesce(F.col(f"{side}_tokens") * F.col(f"{side}_price"), F.lit(0.0)) for side in ("prompt", "completion")) / 1e6
    return priced.groupBy("r.day", "app_id").agg(
        F.sum("requests").alias("requests"),
        F.sum(F.when(F.col("effective_from").isNull(), F.col("requests")).otherwise(0)).alias("unpriced_requests"),
        F.sum(cost).alias("cost_usd"))
