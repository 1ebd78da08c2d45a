"""Minimum support, size thresholds and budgets of the mining runs.

All per-run figures are computed as small aggregates keyed by (env, window);
the percentile behind the size threshold is read from a histogram of itemset
counts (one row per distinct count), so no run's itemsets are ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField,
                               StructType)

from cartwheel import config
from cartwheel.functions.columns import keep_quantile, window_cutoff

# Base minimum support by env and window (days); None is any other window.
# A value 'k/n' means k baskets out of the run's n baskets.
BASE_SUPPORT = {
    "edgj": {7: "0.00016", 30: "0.00015", 90: "0.000206", 180: "0.0001327", None: "0.0002"},
    "v1": {7: "0.00002", 30: "0.000012", 90: "0.000018", 180: "0.00001", None: "0.00002"},
    "v2": {7: "0.00005", 30: "0.000028", 90: "0.000027", 180: "0.00002", None: "1600/n"},
    "demo": {7: "0.00002", 30: "0.00002", 90: "6/n", 180: "9.5/n", None: "1600/n"},
}
# Support of every window of any env not listed above.
DEFAULT_SUPPORT = "0.0001"
# Support added at escalation levels 1, 2 and 3 (not cumulative); other levels add nothing.
ESCALATION_STEP = {1: "0.000002", 2: "0.000005", 3: "0.000007"}

_FRACTION = DecimalType(24, 12)
_PER_N = DecimalType(24, 6)


def _split(value: str) -> tuple[str, str]:
    """'0.0002' -> (fraction, '0'); '9.5/n' -> ('0', '9.5')."""
    return ("0", value[:-2]) if value.endswith("/n") else (value, "0")


def policy_table(spark: SparkSession, base: dict = BASE_SUPPORT) -> DataFrame:
    """The support policy as a table (env, window_days or NULL, fraction, per_n).

    The support of a run with n baskets is ``fraction + per_n / n``.
    """
    from decimal import Decimal
    rows = []
    for env, by_window in base.items():
        for window, value in by_window.items():
            frac, per_n = _split(value)
            rows.append((env, window, Decimal(frac), Decimal(per_n)))
    schema = StructType([StructField("env", StringType()), StructField("window_days", IntegerType()),
                         StructField("fraction", _FRACTION), StructField("per_n", _PER_N)])
    return spark.createDataFrame(rows, schema)


def escalation_step(level) -> F.Column:
    """Support added at an escalation level, as an exact decimal."""
    lvl = F.lit(level) if not isinstance(level, F.Column) else level
    expr = F.lit(0).cast(_FRACTION)
    for k, step in sorted(ESCALATION_STEP.items(), reverse=True):
        expr = F.when(lvl == k, F.lit(step).cast(_FRACTION)).otherwise(expr)
    return expr


def support_policy(counts: DataFrame, level: int = 0, policy: DataFrame | None = None) -> DataFrame:
    """Minimum support and minimum basket count per (env, window).

    ``counts`` has (env, window_days, n_baskets).  The count is
    ceil(support * n) in exact decimal arithmetic, so '6/n' gives 6 baskets
    and 0.00002 * 50,000 gives 1, not 2.
    """
    spark = counts.sparkSession
    policy = policy if policy is not None else policy_table(spark)
    exact = F.broadcast(policy.where(F.col("window_days").isNotNull())
                        .select("env", "window_days", F.col("fraction").alias("f1"),
                                F.col("per_n").alias("p1"), F.lit(True).alias("has1")))
    other = F.broadcast(policy.where(F.col("window_days").isNull())
                        .select("env", F.col("fraction").alias("f2"), F.col("per_n").alias("p2"),
                                F.lit(True).alias("has2")))
    c = (counts.where(F.col("n_baskets") > 0)
         .join(exact, ["env", "window_days"], "left").join(other, ["env"], "left"))
    frac = (F.when(F.col("has1"), F.col("f1")).when(F.col("has2"), F.col("f2"))
            .otherwise(F.lit(DEFAULT_SUPPORT).cast(_FRACTION)))
    per_n = (F.when(F.col("has1"), F.col("p1")).when(F.col("has2"), F.col("p2"))
             .otherwise(F.lit(0).cast(_PER_N)))
    step = escalation_step(level)
    n_dec = F.col("n_baskets").cast(DecimalType(20, 0))
    exact_count = (frac + step) * n_dec + per_n
    support = (frac + step).cast("double") + per_n.cast("double") / F.col("n_baskets").cast("double")
    return c.select("env", "window_days", "n_baskets",
                    support.alias("min_support"),
                    F.ceil(exact_count).cast("bigint").alias("min_count"))


def run_counts(baskets_counts: DataFrame, itemsets: DataFrame, as_of) -> DataFrame:
    """Per (env, window): cutoff, basket count and itemset count of the run."""
    n_sets = itemsets.groupBy("env", "window_days").agg(F.count(F.lit(1)).alias("n_itemsets"))
    cutoff = F.lit(None).cast("timestamp_ntz")
    for d in sorted({r[0] for r in baskets_counts.select("window_days").distinct().collect()}):
        cutoff = F.when(F.col("window_days") == d, window_cutoff(as_of, d)).otherwise(cutoff)
    return (baskets_counts.join(n_sets, ["env", "window_days"], "left")
            .select("env", "window_days", cutoff.alias("cutoff"), "n_baskets",
                    F.coalesce("n_itemsets", F.lit(0)).cast("bigint").alias("n_itemsets")))


# ---------------------------------------------------------------- size threshold

def freq_histogram(itemsets: DataFrame) -> DataFrame:
    """(env, window_days, freq, c, cum_lo, cum_hi, m): how many itemsets have each count.

    ``cum_lo``/``cum_hi`` bound the 0-based ranks the count occupies in
    ascending order; ``m`` is the run's itemset count.  The window runs over
    the histogram, whose size is the number of distinct counts, not itemsets.
    """
    hist = itemsets.groupBy("env", "window_days", "freq").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("env", "window_days").orderBy("freq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("env", "window_days")
    return (hist.withColumn("cum_hi", F.sum("c").over(w))
            .withColumn("cum_lo", F.col("cum_hi") - F.col("c"))
            .withColumn("m", F.sum("c").over(whole)))


def _trigger_col(trigger) -> F.Column:
    if trigger is None:
        return (F.when(F.col("window_days") == 180, F.lit(config.SIZE_TRIGGER_180))
                .otherwise(F.lit(config.SIZE_TRIGGER_OTHER)))
    return F.lit(int(trigger))


def size_threshold(itemsets: DataFrame, target: int = config.SIZE_TARGET,
                   trigger: int | None = None) -> DataFrame:
    """Count cut-off that trims an oversized run towards ``target`` itemsets.

    keep_quantile = 1 - round(target / m, 4); when m exceeds the trigger the
    threshold is the linearly interpolated percentile of the counts at
    keep_quantile, plus one; otherwise it is 0.
    """
    hist = freq_histogram(itemsets)
    kq = keep_quantile(F.col("m"), F.lit(int(target)))
    q = F.greatest(F.lit(0.0), F.least(kq * (F.col("m") - 1), (F.col("m") - 1).cast("double")))
    ranked = (hist.withColumn("keep_quantile", kq).withColumn("q", q)
              .withColumn("r_lo", F.floor("q")).withColumn("r_hi", F.ceil("q")))

    def value_at(rank: str) -> F.Column:
        hit = (F.col("cum_lo") <= F.col(rank)) & (F.col(rank) < F.col("cum_hi"))
        return F.max(F.when(hit, F.col("freq")))

    per_run = ranked.groupBy("env", "window_days").agg(
        F.first("m").alias("n_itemsets"), F.first("keep_quantile").alias("keep_quantile"),
        F.first("q").alias("q"), F.first("r_lo").alias("r_lo"),
        value_at("r_lo").alias("v_lo"), value_at("r_hi").alias("v_hi"))
    triggered = F.col("n_itemsets") > _trigger_col(trigger)
    pct = F.col("v_lo") + (F.col("q") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))
    return per_run.select(
        "env", "window_days", F.col("n_itemsets").cast("bigint").alias("n_itemsets"),
        "keep_quantile", triggered.alias("triggered"),
        F.when(triggered, pct + 1).otherwise(F.lit(0.0)).cast("double").alias("threshold"))


def approx_size_threshold(itemsets: DataFrame, target: int = config.SIZE_TARGET,
                          trigger: int | None = None, accuracy: int = 20_000) -> DataFrame:
    """As :func:`size_threshold`, reading the percentile from a mergeable sketch.

    One pass of ``percentile_approx`` per run (partial sketches are merged
    across tasks).  The run-level keep quantiles are the only values brought
    to the driver, to form the constant percentage list the sketch needs.
    """
    runs = (itemsets.groupBy("env", "window_days").agg(F.count(F.lit(1)).alias("n_itemsets"))
            .withColumn("keep_quantile", keep_quantile(F.col("n_itemsets"), F.lit(int(target))))
            .withColumn("p", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("keep_quantile")))))
    ps = sorted({r["p"] for r in runs.select("p").distinct().collect()})
    if not ps:
        ps = [0.5]
    sketch = itemsets.groupBy("env", "window_days").agg(
        F.percentile_approx("freq", F.array(*[F.lit(p) for p in ps]), accuracy).alias("vals"))
    idx = F.array_position(F.array(*[F.lit(p) for p in ps]), F.col("p"))
    triggered = F.col("n_itemsets") > _trigger_col(trigger)
    return (runs.join(sketch, ["env", "window_days"])
            .select("env", "window_days", F.col("n_itemsets").cast("bigint"), "keep_quantile",
                    triggered.alias("triggered"),
                    F.when(triggered, F.element_at("vals", idx.cast("int")) + 1)
                    .otherwise(F.lit(0)).cast("double").alias("threshold")))


def prune_itemsets(itemsets: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Itemsets whose count reaches their run's threshold; runs without one keep all.

    ``thresholds`` has one row per run, so broadcasting it is bounded by the
    number of (env, window) runs.
    """
    t = F.broadcast(thresholds.select("env", "window_days", "threshold"))
    return (itemsets.join(t, ["env", "window_days"], "left")
            .where(F.col("freq") >= F.coalesce(F.col("threshold"), F.lit(0.0)))
            .select("env", "window_days", "items", "freq"))


# ---------------------------------------------------------------- budgets

def support_for_budget(baskets_counts: DataFrame, itemsets_at_floor: DataFrame,
                       budget: int = config.SIZE_TARGET, floor: int = 2) -> DataFrame:
    """Smallest basket count >= floor whose itemset result has at most ``budget`` rows.

    The itemsets mined at ``floor`` contain, for every higher count c, exactly
    the itemsets of count >= c, so one mining and its histogram answer every c.
    """
    hist = freq_histogram(itemsets_at_floor)
    # Raising the count to v + 1 leaves m - cum_hi(v) itemsets.
    above = hist.select("env", "window_days", "m", "freq",
                        (F.col("m") - F.col("cum_hi")).alias("left_after"))
    best = (above.where(F.col("left_after") <= budget)
            .groupBy("env", "window_days")
            .agg(F.first("m").alias("m"), F.min_by(F.struct("freq", "left_after"), "freq").alias("b")))
    totals = itemsets_at_floor.groupBy("env", "window_days").agg(F.count(F.lit(1)).alias("m_all"))
    out = (baskets_counts.select("env", "window_days").join(totals, ["env", "window_days"], "left")
           .join(best.select("env", "window_days", "b"), ["env", "window_days"], "left"))
    m_all = F.coalesce(F.col("m_all"), F.lit(0))
    fits = m_all <= budget
    return out.select(
        "env", "window_days",
        F.when(fits, F.lit(int(floor))).otherwise(F.col("b.freq") + 1).cast("bigint").alias("min_count"),
        F.when(fits, m_all).otherwise(F.col("b.left_after")).cast("bigint").alias("n_itemsets"))


def counts_at_levels(itemsets: DataFrame, level_counts: DataFrame) -> DataFrame:
    """Itemset count at each (env, window, level, min_count) of ``level_counts``.

    ``itemsets`` must be mined at a count no higher than any listed one; the
    count at c is then the number of its itemsets with freq >= c.
    """
    hist = freq_histogram(itemsets).select("env", "window_days", "freq", "c")
    joined = level_counts.join(hist, ["env", "window_days"], "left")
    return (joined.groupBy("env", "window_days", "level", "min_count")
            .agg(F.sum(F.when(F.col("freq") >= F.col("min_count"), F.col("c")).otherwise(0))
                 .cast("bigint").alias("n_itemsets")))


def mining_with_escalation(level_counts: DataFrame, budget: int = config.SIZE_TARGET) -> DataFrame:
    """First escalation level whose itemset count fits ``budget``, else level 3.

    ``level_counts`` has (env, window_days, level, min_count, n_itemsets).
    """
    # Fitting levels sort first, lowest level first; if none fits, level 3 wins.
    key = F.when(F.col("n_itemsets") <= budget, F.col("level")).otherwise(1000 - F.col("level"))
    chosen = level_counts.groupBy("env", "window_days").agg(
        F.min_by(F.struct("level", "min_count", "n_itemsets"), key).alias("c"))
    return chosen.select("env", "window_days", F.col("c.level").cast("int").alias("level"),
                         F.col("c.min_count").alias("min_count"), F.col("c.n_itemsets").alias("n_itemsets"))
