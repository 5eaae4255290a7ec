"""Distribution summaries: exact interpolated quantiles and their approximate variant.

Exact quantiles are computed from a value histogram instead of collecting each
group's values: rows are first counted per (group, value) with a map-side
combined aggregate, then one window per group turns the counts into rank
ranges, and a last aggregate on the same partitioning picks the values at the
wanted ranks. A group therefore costs one row per *distinct* value, which keeps
population-wide groups (all subjects of a week) bounded by the value domain
(sleep hours in tenths, whole minutes) rather than by the number of people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIVE_NUMBER = (("Min", None), ("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75), ("Max", None))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation as NumPy's 'linear' method evaluates it."""
    diff = b - a
    return F.when(t >= F.lit(0.5), b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[tuple[str, float | None]] = FIVE_NUMBER,
                    count_name: str | None = None, sums: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``keys``.

    ``probs`` lists (output name, q); q of None means min for the first entry
    and max otherwise. Nulls are skipped; a group whose values are all null keeps
    its row with null statistics. With ``count_name`` the number of non-null
    values is added, and the sums of the whole-number columns ``sums``. Results
    are doubles.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    hist = (df.select(*keys, v.alias("_v"), *sums)
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums]))
    counted = F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    running = (Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys)
    ranked = (hist.withColumn("_end", F.sum(counted).over(running))
              .withColumn("_total", F.sum(counted).over(whole)))

    aggs = [F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.max("_total").alias("_total"),
            *[F.sum(c).cast("long").alias(c) for c in sums]]
    for i, (_, q) in enumerate(probs):
        if q is None:
            continue
        pos = F.lit(float(q)) * (F.col("_total") - F.lit(1)).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_v").isNotNull() & (F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end")))
            aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{side}{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)

    out = [F.col(k) for k in (*keys, *sums)]
    if count_name:
        out.append(F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias(count_name))
    for i, (name, q) in enumerate(probs):
        if q is None:
            out.append(F.col("_min" if i == 0 else "_max").alias(name))
        else:
            pos = F.lit(float(q)) * (F.col("_total") - F.lit(1)).cast("double")
            t = pos - F.floor(pos)
            out.append(_lerp(F.col(f"_lo{i}"), F.col(f"_hi{i}"), t).alias(name))
    return picked.select(*out)


def bucketed_exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                             probs: Sequence[tuple[str, float]], width: float,
                             count: str | None = None) -> DataFrame:
    """Exact interpolated quantiles for values from a wide domain (e.g. seconds).

    Two levels keep every window bounded even when one group holds a large
    share of all rows with mostly distinct values: counts per bucket of
    ``width`` are ranked first (one row per bucket), then exact values are
    ranked only inside the few buckets that contain a wanted rank (at most
    ``width`` distinct values each when values are whole numbers). Results
    equal :func:`exact_quantiles`; a group whose values are all null keeps its
    row with nulls. With ``count``, that column tells how often each row counts.
    """
    keys = list(keys)
    times = F.col(count) if count else F.lit(1)
    hist = (df.select(*keys, F.col(value).cast("double").alias("_v"), times.alias("_n"))
            .groupBy(*keys, "_v").agg(F.sum("_n").alias("_n"))
            .withColumn("_b", F.floor(F.col("_v") / F.lit(float(width)))))
    counted = F.when(F.col("_b").isNotNull(), F.col("_bn")).otherwise(F.lit(0))
    running = (Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = (hist.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
               .withColumn("_bend", F.sum(counted).over(running))
               .withColumn("_total", F.sum(counted).over(Window.partitionBy(*keys))))
    ranks = []
    for i, (_, q) in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_total") - F.lit(1)).cast("double")
        ranks += [(f"_lo{i}", F.floor(pos)), (f"_hi{i}", F.ceil(pos))]
    holds = [(F.col("_bend") - F.col("_bn") <= r) & (r < F.col("_bend")) for _, r in ranks]
    wanted = F.col("_b").isNotNull() & F.greatest(*holds)
    targets = buckets.where(wanted).select(*keys, "_b", (F.col("_bend") - F.col("_bn")).alias("_bstart"), "_total")
    inner_w = (Window.partitionBy(*keys, "_b").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = (hist.join(targets, [*keys, "_b"])
             .withColumn("_end", F.col("_bstart") + F.sum("_n").over(inner_w)))
    picks = []
    for name, r in ranks:
        hit = (F.col("_end") - F.col("_n") <= r) & (r < F.col("_end"))
        picks.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    picked = inner.groupBy(*keys).agg(*picks)
    groups = buckets.groupBy(*keys).agg(F.max("_total").alias("_total"))
    out = groups.join(picked, keys, "left")
    cols = [F.col(k) for k in keys]
    for i, (name, q) in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_total") - F.lit(1)).cast("double")
        cols.append(_lerp(F.col(f"_lo{i}"), F.col(f"_hi{i}"), pos - F.floor(pos)).alias(name))
    return out.select(*cols)


def approx_quantile_columns(value: str, probs: Sequence[tuple[str, float]],
                            accuracy: int = 10000) -> list[Column]:
    """Aggregate expressions for approximate quantiles (observed values).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches after the shuffle; with the default accuracy the rank error is at
    most n / accuracy.
    """
    qs = [q for _, q in probs]
    arr = F.percentile_approx(F.col(value), qs, accuracy)
    return [arr.getItem(i).alias(name) for i, (name, _) in enumerate(probs)]
