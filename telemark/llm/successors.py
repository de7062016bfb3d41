"""Each document together with the next one in order of doc_id, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, make_rows: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply `make_rows` to (doc_id, text, next text) in ascending order of doc_id.

    After the last document comes the first again. Rows of one doc_id are
    ordered by text, rows without one come last. `make_rows` gets a range of
    documents at a time and returns a tuple of `schema` for each.

    Texts are shuffled once, into ranges of doc_id. The first document of a range is
    also sent to the range before it; only the ranges' bounds pass the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = F.lit(float("inf"))
    source = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), last).alias("position"))
    quantiles = source.approxQuantile("position", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    cuts = sorted(set(quantiles) - {float("inf")})
    bounds = [float("-inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=bounds, inputCol="position", outputCol="range", handleInvalid="keep").transform(source)

    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first_id")).orderBy("range").collect()
    earlier = [(r["range"], r["first_id"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    heads = spark.createDataFrame(earlier, "range double, first_id bigint, earlier double")
    own = F.struct(F.col("range").alias("target"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("earlier").alias("target"), F.lit(True).alias("borrowed"))
    dealt = (ranged.join(F.broadcast(heads), "range")
             .select("doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.array(own, lent))
                                                 .otherwise(F.array(own))).alias("to"))
             .select("to.*", "doc_id", "text").repartitionByRange(ranges, "target")
             .sortWithinPartitions("target", "borrowed", F.asc_nulls_last("doc_id"), "text"))

    def with_next(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        waiting = None
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for target, borrowed, doc_id, text in zip(batch["target"], batch["borrowed"], ids, batch["text"]):
                if waiting and waiting[0] == target:
                    yield waiting[1], waiting[2], text
                waiting = None if borrowed else (target, None if doc_id is pd.NA else doc_id, text)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for row in make_rows(with_next(batches)):
            rows.append(row)
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = [column.split()[0] for column in schema.split(", ")]
    return dealt.mapInPandas(apply, schema)
