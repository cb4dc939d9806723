"""Per-group quantiles and box-plot statistics.

:func:`exact_quantiles` computes exact quantiles with linear interpolation
between sorted values at position ``p * (n - 1)`` without ever holding a whole
group in one task: it selects the needed ranks by narrowing a value band with
sketches and exact counts, both merged map-side. :func:`box_stats` adds the
1.5 IQR whiskers and the outlier count. :func:`approx_quantiles` trades
exactness for one bounded sketch per group (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5
# Rank selection: a band is finished by sorting once it holds at most
# BAND_LIMIT values; each round splits it at SPLITS sketched quantiles.
BAND_LIMIT = 100_000
SPLITS = 256
SKETCH_ACCURACY = 10_000
MAX_ROUNDS = 8


def _materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: a reliable checkpoint when the session has a
    checkpoint folder, else kept in memory and on disk."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _in_band() -> Column:
    """The value lies strictly between the band ends; a NULL end is open."""
    return (F.col("lo").isNull() | (F.col("_v") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("_v") < F.col("hi")))


def select_ranks(
    values: DataFrame,
    ranks: DataFrame,
    band_limit: int = BAND_LIMIT,
    splits: int = SPLITS,
    accuracy: int = SKETCH_ACCURACY,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """The ``k``-th smallest ``_v`` (0-based) of each group ``_gk`` for every
    row of ``ranks`` (``_gk``, ``k`` and the group size ``n``); returns those
    rows with ``value``. ``_gk`` is a struct of the group columns, so NULL
    group values match each other in joins.

    Each target keeps a band (``lo``, ``hi``) known to hold its answer, with
    its rank ``kk`` and the count ``m`` of values within the band. A round
    sketches the band's quantiles, takes the two sketched values around
    ``kk`` and counts exactly how many band values lie below and at each; the
    answer is then one of the two values or lies in one of three narrower
    bands. Sketch error only slows the narrowing, never changes the answer.
    Bands of at most ``band_limit`` values are finished by one window over
    their distinct values. All other work is aggregation merged map-side, so
    no group is gathered in one task."""
    target = ["_gk", "k"]
    state = _materialize(
        ranks.select(
            "_gk",
            "k",
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
            F.col("k").alias("kk"),
            F.col("n").alias("m"),
            F.lit(None).cast("double").alias("value"),
        )
    )

    def band_rows(open_targets: DataFrame) -> DataFrame:
        return values.join(open_targets, "_gk").where(_in_band())

    fractions = [i / splits for i in range(splits + 1)]
    for _ in range(max_rounds):
        # Targets are a few ranks per group, so this check reads a small table.
        wide = state.where(F.col("value").isNull() & (F.col("m") > band_limit))
        if wide.isEmpty():
            break
        sketch = band_rows(wide).groupBy(*target).agg(F.percentile_approx("_v", fractions, accuracy).alias("_cuts"))
        # Cut values one step either side of the target's relative rank.
        step = F.floor((F.col("kk") + F.lit(0.5)) / F.col("m") * F.lit(splits)).cast("int")
        picked = wide.join(sketch, target).select(
            *wide.columns,
            F.element_at("_cuts", F.greatest(step, F.lit(0)) + 1).alias("a"),
            F.element_at("_cuts", F.least(step + 1, F.lit(splits)) + 1).alias("b"),
        )
        counted = (
            band_rows(picked.drop("m", "value"))
            .groupBy(*target)
            .agg(
                F.count_if(F.col("_v") < F.col("a")).alias("lt_a"),
                F.count_if(F.col("_v") <= F.col("a")).alias("le_a"),
                F.count_if(F.col("_v") < F.col("b")).alias("lt_b"),
                F.count_if(F.col("_v") <= F.col("b")).alias("le_b"),
            )
        )
        kk, a, b, m = F.col("kk"), F.col("a"), F.col("b"), F.col("m")
        lt_a, le_a, lt_b, le_b = F.col("lt_a"), F.col("le_a"), F.col("lt_b"), F.col("le_b")
        below_a, at_a, between, at_b = kk < lt_a, kk < le_a, kk < lt_b, kk < le_b
        narrowed = picked.join(counted, target).select(
            "_gk",
            "k",
            F.when(below_a, F.col("lo")).when(between, a).otherwise(b).alias("lo"),
            F.when(below_a, a).when(between, b).otherwise(F.col("hi")).alias("hi"),
            F.when(below_a, kk).when(between, kk - le_a).otherwise(kk - le_b).alias("kk"),
            F.when(below_a, lt_a).when(between, lt_b - le_a).otherwise(m - le_b).alias("m"),
            F.when(below_a, F.lit(None)).when(at_a, a).when(between, F.lit(None)).when(at_b, b).cast("double").alias("value"),
        )
        untouched = state.join(wide.select(*target), target, "left_anti")
        state = _materialize(untouched.unionByName(narrowed))

    # Finish: the kk-th value of each remaining band, over its distinct values.
    open_targets = state.where(F.col("value").isNull()).drop("value")
    per_value = band_rows(open_targets).groupBy(*target, "kk", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*target).orderBy("_v"))
    chosen = (
        per_value.withColumn("_upto", upto)
        .where((F.col("_upto") - F.col("_c") <= F.col("kk")) & (F.col("kk") < F.col("_upto")))
        .select(*target, F.col("_v").alias("_found"))
    )
    done = state.join(chosen, target, "left").select(*target, F.coalesce("value", "_found").alias("value"))
    return ranks.join(done, target)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], **selection) -> DataFrame:
    """Exact count and quantiles of ``value`` per group, as ``n`` and an array
    ``_q`` in the order of ``probs``: linear interpolation between the sorted
    values at ranks ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))``.

    NULL values are ignored; a NULL group key is a group of its own."""
    values = _materialize(
        df.where(F.col(value).isNotNull()).select(F.struct(*group).alias("_gk"), F.col(value).cast("double").alias("_v"))
    )
    counts = values.groupBy("_gk").agg(F.count(F.lit(1)).alias("n"))
    positions = (
        counts.select("_gk", "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("qi", "p"))
        .withColumn("h", F.col("p") * (F.col("n") - 1))
        .withColumn("_kl", F.floor("h"))
        .withColumn("_ku", F.ceil("h"))
    )
    ranks = positions.select("_gk", "n", F.explode(F.array("_kl", "_ku")).alias("k")).distinct()
    picked = select_ranks(values, ranks, **selection)
    lower = picked.select("_gk", F.col("k").alias("_kl"), F.col("value").alias("_vl"))
    upper = picked.select("_gk", F.col("k").alias("_ku"), F.col("value").alias("_vu"))
    joined = positions.join(lower, ["_gk", "_kl"]).join(upper, ["_gk", "_ku"])
    vl, vu = F.col("_vl"), F.col("_vu")
    q = F.when(vl == vu, vl).otherwise(vl + (F.col("h") - F.col("_kl")) * (vu - vl))
    ordered = joined.groupBy("_gk", "n").agg(F.sort_array(F.collect_list(F.struct("qi", q.alias("q")))).alias("_s"))
    return ordered.select(*[F.col(f"_gk.{g}").alias(g) for g in group], "n", F.transform("_s", lambda x: x["q"]).alias("_q"))


def box_stats(df: DataFrame, group: Sequence[str], value: str, **selection) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``value`` per ``group``.

    Quartiles are exact (:func:`exact_quantiles`); whiskers and outliers are
    one more aggregation. NULL values are ignored; a NULL group key is a group
    of its own.
    """
    values = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    quart = exact_quantiles(values, group, "_v", QUARTILES, **selection)
    quart = quart.select(
        *group,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    renamed = [f"_g{i}" for i in range(len(group))]
    stats = quart.select(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "q1", "_iqr", "q3")
    lo = F.col("q1") - F.lit(WHISKER_IQR) * F.col("_iqr")
    hi = F.col("q3") + F.lit(WHISKER_IQR) * F.col("_iqr")
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group, renamed)]
    fences = (
        values.join(stats, cond)
        .groupBy(*renamed)
        .agg(
            F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
            F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
        )
    )
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group, renamed)]
    return quart.join(fences, cond).select(
        *group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    Each returned value is one of the group's values whose rank is within
    ``n / accuracy`` of the exact one.
    """
    values = df.where(F.col(value).isNotNull())
    return values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"),
    )
