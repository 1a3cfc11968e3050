"""Ranking and rating-error metrics.

Ranked lists come in long form (key, item, rank); relevant items as distinct
(key, item) pairs. A hit is found by joining the two on (key, item), so a
relevant set is never held as one array, however many items a hot user rated.
Per-key work then runs over the hits alone, which are few beside the list rows.

* precision@k = hits in the first k / k, even when the list is shorter;
* MAP = for each hit at position i, hits so far / i, summed and divided by |R|;
* NDCG@k = DCG / IDCG with gain 1/log2(i + 1) at hits; the ideal list has
  min(|R|, k) hits.

A key with an empty relevant set contributes 0 to every mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KS = (1, 3, 5)


def _log2(c):
    return F.log(2.0, c)


def ranking_metrics(lists: DataFrame, relevant: DataFrame, key: str = "user_id", item: str = "item_id",
                    rank: str = "rank", ks: Sequence[int] = DEFAULT_KS,
                    require_relevant: bool = False) -> DataFrame:
    """Rows (metric, k, value): precision and ndcg at each k, then map with null k.

    Means run over every key that has a list; with ``require_relevant`` only
    keys with a non-empty relevant set count.
    """
    rel = relevant.select(key, item).distinct()
    hits = lists.select(key, item, F.col(rank).cast("int").alias("_rank")).join(rel, [key, item])
    return _metrics_of_hits(lists.select(key).distinct(), hits, rel, key, ks, require_relevant)


def ranked_list_metrics(lists: DataFrame, relevant: DataFrame, key: str = "user_id", item: str = "item_id",
                        ranked: str = "ranked", ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """``ranking_metrics`` of lists that are one row per key, with the items in rank order in the array ``ranked``.

    Each relevant item is looked up in its key's list, so that no list is
    taken apart, sorted or shuffled row by row.
    """
    rel = relevant.select(key, item).distinct()
    place = F.array_position(ranked, F.col(item)).cast("int")
    hits = rel.join(lists.select(key, ranked), key).select(key, place.alias("_rank")).where(F.col("_rank") > 0)
    return _metrics_of_hits(lists.select(key), hits, rel, key, ks)


def _metrics_of_hits(keys: DataFrame, hits: DataFrame, rel: DataFrame, key: str, ks: Sequence[int],
                     require_relevant: bool = False) -> DataFrame:
    """The metrics from the keys that have a list, the ranks of their hits and the distinct relevant pairs."""
    rel_sizes = rel.groupBy(key).agg(F.count(F.lit(1)).alias("_n_rel"))
    upto = Window.partitionBy(key).orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hits.withColumn("_cum", F.count(F.lit(1)).over(upto))

    aggs = [F.sum(F.col("_cum") / F.col("_rank")).alias("_ap_sum")]
    for k in ks:
        aggs.append(F.sum(F.when(F.col("_rank") <= k, 1).otherwise(0)).alias(f"_hits_{k}"))
        aggs.append(F.sum(F.when(F.col("_rank") <= k, 1.0 / _log2(F.col("_rank") + 1.0)).otherwise(0.0)).alias(f"_dcg_{k}"))
    per_key = (keys.join(hits.groupBy(key).agg(*aggs), key, "left").join(rel_sizes, key, "left")
               .na.fill(0, ["_ap_sum", "_n_rel", *[f"_{name}_{k}" for k in ks for name in ("hits", "dcg")]]))
    if require_relevant:
        per_key = per_key.where(F.col("_n_rel") > 0)

    cols = [F.when(F.col("_n_rel") > 0, F.col("_ap_sum") / F.col("_n_rel")).otherwise(0.0).alias("_ap")]
    for k in ks:
        ideal_hits = F.least(F.col("_n_rel"), F.lit(k))
        idcg = F.aggregate(F.sequence(F.lit(1), F.greatest(ideal_hits, F.lit(1))),
                           F.lit(0.0), lambda acc, i: acc + 1.0 / _log2(i + 1.0))
        cols.append((F.col(f"_hits_{k}") / F.lit(float(k))).alias(f"_p_{k}"))
        cols.append(F.when(ideal_hits > 0, F.col(f"_dcg_{k}") / idcg).otherwise(0.0).alias(f"_ndcg_{k}"))
    means = per_key.select(*cols).agg(*[F.avg(c).alias(c) for c in
                                        ["_ap", *[f"_p_{k}" for k in ks], *[f"_ndcg_{k}" for k in ks]]])
    rows = [F.struct(F.lit("precision").alias("metric"), F.lit(k).alias("k"), F.col(f"_p_{k}").alias("value"))
            for k in ks]
    rows += [F.struct(F.lit("ndcg").alias("metric"), F.lit(k).alias("k"), F.col(f"_ndcg_{k}").alias("value"))
             for k in ks]
    rows.append(F.struct(F.lit("map").alias("metric"), F.lit(None).cast("int").alias("k"),
                         F.col("_ap").alias("value")))
    return means.select(F.explode(F.array(*rows)).alias("m")).select(
        "m.metric", F.col("m.k").cast("int").alias("k"), F.col("m.value").cast("double").alias("value"))


def error_metrics(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: rmse, r2 (= 1 - SSE/SST, null when the labels have no variance) and n."""
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(F.avg(err * err).alias("_mse"), F.var_pop(label).alias("_var"),
                     F.count(F.lit(1)).alias("n"))
    return agg.select(F.sqrt("_mse").alias("rmse"),
                      F.when(F.col("_var") > 0, 1.0 - F.col("_mse") / F.col("_var")).alias("r2"),
                      F.col("n").cast("long").alias("n"))


def metric_rows(error: DataFrame, extra: dict | None = None) -> DataFrame:
    """Turn an ``error_metrics`` row into (metric, k, value) rows: rmse and r2, k null."""
    rows = [F.struct(F.lit("rmse").alias("metric"), F.lit(None).cast("int").alias("k"),
                     F.col("rmse").alias("value")),
            F.struct(F.lit("r2").alias("metric"), F.lit(None).cast("int").alias("k"),
                     F.col("r2").alias("value"))]
    for name, col in (extra or {}).items():
        rows.append(F.struct(F.lit(name).alias("metric"), F.lit(None).cast("int").alias("k"),
                             F.col(col).cast("double").alias("value")))
    return error.select(F.explode(F.array(*rows)).alias("m")).select(
        "m.metric", F.col("m.k").cast("int").alias("k"), F.col("m.value").cast("double").alias("value"))
