"""Descriptive statistics: summaries, quantiles, histograms, tables, R².

Exact quantiles use Spark's ``percentile`` aggregate, whose buffer is a map of
distinct value to count, merged across partitions.  Its memory therefore grows
with the number of distinct values of a column, not with rows: for cent-valued
money and hundredth-of-a-mile distances that is bounded at any scale.  For
high-cardinality columns the ``*_approx`` variants run ``percentile_approx``,
whose summary is fixed-size with a guaranteed rank error.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def numeric_summary(df: DataFrame, cols: Sequence[str], exact: bool = True,
                    accuracy: int = 10_000) -> DataFrame:
    """Min, Q1, median, mean, Q3 and max per column, NULLs skipped.

    Quantiles are exact, interpolated linearly at position p*(n-1); with
    ``exact=False`` they come from fixed-size summaries with rank error at
    most n / ``accuracy``.  All columns are summarized in one pass.
    """
    aggs = []
    for c in cols:
        q = (F.percentile(F.col(c), list(QUARTILES)) if exact
             else F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy))
        aggs += [F.min(c).cast("double").alias(f"{c}__min"),
                 q.alias(f"{c}__q"),
                 F.avg(c).alias(f"{c}__mean"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__q")[0].alias("q1"),
                     F.col(f"{c}__q")[1].alias("median"),
                     F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__q")[2].alias("q3"),
                     F.col(f"{c}__max").alias("max")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def quartiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.75),
              exact: bool | str = True, accuracy: int = 10_000) -> dict[str, list[float]]:
    """Quantiles of several columns, returned to the driver.

    ``exact=True`` uses ``percentile`` (one pass), ``False`` uses
    ``percentile_approx`` (one pass, fixed size), and ``"select"`` uses
    :func:`selected_quantiles` (exact, a few passes, bounded memory).  Only
    ``len(cols) * len(probs)`` numbers are returned.
    """
    if exact == "select":
        return {c: selected_quantiles(df, c, probs) for c in cols}
    if exact:
        aggs = [F.percentile(F.col(c), list(probs)).alias(c) for c in cols]
    else:
        aggs = [F.percentile_approx(F.col(c), list(probs), accuracy).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: [None if v is None else float(v) for v in (row[c] or [None] * len(probs))] for c in cols}


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                   names: Sequence[str] = ("q1", "median", "q3"), exact: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """One row per column with its quantiles, computed in one pass.

    With ``exact=False`` the rank error is at most ``n / accuracy``.
    """
    if exact:
        aggs = [F.percentile(F.col(c), list(probs)).alias(c) for c in cols]
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     *[F.col(c)[i].cast("double").alias(n) for i, n in enumerate(names)]) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, width: float | str | Decimal = "0.1") -> DataFrame:
    """Equal-width, right-closed bins ((k-1)w, kw] of ``col``, empty bins included.

    Values are compared with bin edges in exact decimal arithmetic.  With m
    and M the smallest and largest value, bins run from floor(m/w)+1 to
    max(that, ceil(M/w)); the minimum always falls in the first bin.  The bin
    range is generated with ``spark.range`` and the counts are left-joined on
    it, so no bin list ever passes through the driver.
    """
    w = Decimal(str(width))
    wlit = F.lit(w)
    xd = F.col(col).cast("decimal(38,10)")
    vals = df.select(xd.alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("m"), F.max("x").alias("M")).first()
    spark = df.sparkSession
    schema = "bin bigint, lo double, hi double, n bigint"
    if bounds["m"] is None:
        return spark.createDataFrame([], schema)
    k_min = int((bounds["m"] / w).to_integral_value(rounding="ROUND_FLOOR")) + 1
    k_max = max(k_min, int((bounds["M"] / w).to_integral_value(rounding="ROUND_CEILING")))
    counts = (vals.select(F.greatest(F.ceil(F.col("x") / wlit).cast("long"), F.lit(k_min)).alias("bin"))
              .groupBy("bin").count())
    bins = spark.range(k_min, k_max + 1).withColumnRenamed("id", "bin")
    return (bins.join(counts, "bin", "left")
            .select("bin",
                    ((F.col("bin") - 1).cast("decimal(38,0)") * wlit).cast("double").alias("lo"),
                    (F.col("bin").cast("decimal(38,0)") * wlit).cast("double").alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n")))


def pretty_width(lo: float, hi: float, breaks: int) -> Decimal:
    """A bin width of 1, 2 or 5 times a power of ten giving about ``breaks`` bins.

    This is how a requested number of breaks becomes a readable width: the
    raw width ``(hi - lo) / breaks`` is rounded to the nearest such value.
    """
    import math

    span = float(hi) - float(lo)
    if span <= 0 or breaks <= 0:
        return Decimal(1)
    raw = span / breaks
    power = math.floor(math.log10(raw))
    best = min((m * 10.0 ** power for m in (1, 2, 5, 10)), key=lambda w: abs(w - raw))
    return Decimal(repr(best)).normalize()


def histogram_breaks(df: DataFrame, col: str, breaks: int) -> DataFrame:
    """:func:`histogram` with the width chosen from a number of breaks."""
    b = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if b["lo"] is None:
        return histogram(df, col, 1)
    return histogram(df, col, pretty_width(b["lo"], b["hi"], breaks))


def group_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Row count, mean and exact median of ``col`` per non-NULL ``by`` value."""
    return (df.filter(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias(f"mean_{col}"),
                 F.median(col).alias(f"median_{col}")))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """(value, n) for every non-NULL value of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).count() \
        .withColumnRenamed("count", "n")


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """The commonest non-NULL value with its count; the smallest value wins a tie.

    A distributed top-1 over the frequency table, never a global sort.
    """
    return frequency_table(df, col).orderBy(F.desc("n"), F.asc("value")).limit(1)


def r_squared(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """``n, sse, sst, r2`` with r2 = 1 - SSE/SST (NULL when SST is 0).

    SST is taken around the mean of ``actual`` over the same rows, so r2 can
    be negative; it is not a squared correlation.  Two passes of partial sums
    (mean first, then the squares) keep the sums numerically stable.
    """
    rows = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(actual).alias("mean_y")).first()
    mean_y = first["mean_y"]
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col(actual) - F.col(predicted), 2)).alias("sse"),
        F.sum(F.pow(F.col(actual) - F.lit(mean_y if mean_y is not None else 0.0), 2)).alias("sst"))
    return out.select(
        "n", F.col("sse").cast("double").alias("sse"), F.col("sst").cast("double").alias("sst"),
        F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: int = 64, spread_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    A window over a whole group would sort all of its rows in one task.  The
    rows are first split into ``spread`` sub-groups by a hash of
    ``spread_key`` (or of the whole row); each keeps its own top ``k``, and
    only those ``spread * k`` survivors per group meet in the final window.
    ``order`` must be a total order for ties to resolve the same way.
    """
    key = F.col(spread_key) if spread_key else F.struct(*df.columns)
    salted = df.withColumn("_spread", F.pmod(F.xxhash64(key), F.lit(spread)))
    w1 = Window.partitionBy(*groups, "_spread").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return (local.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
            .drop("_spread", "_r"))


def _select_rank(x: DataFrame, rank: int, accuracy: int, limit: int) -> float:
    """The value at 0-based ``rank`` of column ``x`` (sorted), found by narrowing.

    ``percentile_approx`` misplaces a rank by at most (rows / accuracy), so two
    approximate quantiles bracket the wanted value.  Rows below the bracket
    are counted, the bracket's rows become the new input, and once it holds
    at most ``limit`` distinct values they are fetched with their counts and
    the rank is read off directly.  Each round shrinks the input by a factor
    of about accuracy / 4.
    """
    if accuracy < 10:
        raise ValueError("accuracy must be at least 10 for the bracket to shrink")
    sub, below = x, 0
    for _ in range(64):
        counts = sub.groupBy("x").agg(F.count(F.lit(1)).alias("c")).orderBy("x").limit(limit + 1).collect()
        if len(counts) <= limit:
            seen = below
            for row in counts:
                seen += row["c"]
                if seen > rank:
                    return float(row["x"])
            raise ValueError("rank beyond the data")
        m = sub.count()
        q = (rank - below) / max(m - 1, 1)
        eps = 2.0 / accuracy
        lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
        a, b = sub.agg(F.percentile_approx("x", [lo_q, hi_q], accuracy)).first()[0]
        below += sub.filter(F.col("x") < F.lit(a)).count()
        sub = sub.filter((F.col("x") >= F.lit(a)) & (F.col("x") <= F.lit(b)))
    raise RuntimeError("rank selection did not converge")


def selected_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000,
                       limit: int = 100_000) -> list[float | None]:
    """Exact quantiles (linear interpolation at p*(n-1)) by distributed rank selection.

    Unlike ``percentile``, no task ever holds every distinct value: the
    driver receives at most ``limit`` (value, count) pairs per round.
    """
    import math

    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull()).persist()
    try:
        n = x.count()
        if n == 0:
            return [None for _ in probs]
        cache: dict[int, float] = {}
        out = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            for r in (lo, hi):
                if r not in cache:
                    cache[r] = _select_rank(x, r, accuracy, limit)
            v_lo, v_hi = cache[lo], cache[hi]
            out.append(v_lo if hi == lo else (hi - pos) * v_lo + (pos - lo) * v_hi)
        return out
    finally:
        x.unpersist()
