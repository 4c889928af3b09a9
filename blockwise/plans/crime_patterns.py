"""Where and when crime stands out: clusters of zones, shifts in monthly series, late reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.functions.scalars import strict_date, year_month
from blockwise.operators.spatial import zone_edges


def zone_neighbours(zones: DataFrame) -> DataFrame:
    """``zone_id, neighbour`` for every ordered pair of zones that share an edge."""
    edges = zones.select("zone_id", F.inline(zone_edges(zones))).where("x1 <> x2 or y1 <> y2")
    ends = [F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y")) for i in (1, 2)]
    shared = edges.select("zone_id", F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    other = shared.withColumnRenamed("zone_id", "neighbour")
    return shared.join(other, ["a", "b"]).where("zone_id <> neighbour").select("zone_id", "neighbour").distinct()


def crime_hot_spots(zones: DataFrame, crimes: DataFrame) -> DataFrame:
    """How far each zone's complaints, together with its neighbours', are from what chance gives.

    ``crimes(zone_id, crime_count)`` may lack zones, which then have none.  ``z_score`` is the
    local sum in standard deviations around its mean if the counts were dealt to the zones at
    random; it is null where nothing can vary.
    """
    counts = zones.select("zone_id").join(crimes, "zone_id", "left").select("zone_id", F.coalesce("crime_count", F.lit(0)).alias("crime_count"))
    around = zone_neighbours(zones).join(counts.withColumnsRenamed({"zone_id": "neighbour", "crime_count": "near"}), "neighbour")
    around = around.groupBy("zone_id").agg(F.count("*").alias("neighbours"), F.sum("near").alias("near"))
    exact = F.col("crime_count").cast("decimal(19,0)")
    totals = counts.agg(F.count("*").alias("n"), F.sum(exact).alias("t"), F.sum(exact * exact).alias("q"))
    local = counts.join(around, "zone_id", "left").select(
        "zone_id", F.coalesce("neighbours", F.lit(0)).cast("int").alias("neighbours"), "crime_count",
        (F.col("crime_count") + F.coalesce("near", F.lit(0))).alias("local_count"),
    )
    k, n = F.col("neighbours") + 1, F.col("n")
    spread = (n * F.col("q") - F.col("t") * F.col("t")).cast("double") * k * (n - k) / F.nullif(n - 1, F.lit(0))
    score = (n * F.col("local_count") - k * F.col("t")).cast("double") / F.sqrt(F.when(spread > 0, spread))
    # the totals are one row
    return local.join(F.broadcast(totals)).select("zone_id", "neighbours", "crime_count", "local_count", score.alias("z_score"))


def steady_periods(counts: np.ndarray) -> list[int]:
    """Lengths of the periods of steady level that explain monthly ``counts`` best.

    A period of m months with c events costs 3 ln(n) - 2 c ln(c / m): the likelihood of
    a constant rate, and a price for every further period.  Of splits that cost the same, the one
    with fewest periods wins, then the one whose first differing period is shorter.
    """
    n = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    cost, periods, first = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for start in range(n - 1, -1, -1):
        months, events = np.arange(1, n - start + 1), sums[start + 1 :] - sums[start]
        own = 3 * np.log(n) - 2 * events * np.log(np.where(events > 0, events, months) / months)
        total, pieces = own + cost[start + 1 :], 1 + periods[start + 1 :]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * np.abs(total.min()))
        best = equal[pieces[equal].argmin()]
        cost[start], periods[start], first[start] = total[best], pieces[best], best + 1
    out = []
    while sum(out) < n:
        out.append(int(first[sum(out)]))
    return out


def trend_breaks(series: DataFrame) -> DataFrame:
    """The periods of steady level of each name in ``series(ntaname, year_month, crime_count)``.

    Every series runs from the first to the last month of the whole table; months without
    a row count 0.
    """
    span = series.agg(F.min("year_month"), F.max("year_month")).first()
    months = pd.period_range(*span, freq="M").strftime("%Y-%m") if span[0] else pd.Index([])

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        # one row per month at most
        counts = rows.groupby("year_month")["crime_count"].sum().reindex(months, fill_value=0).to_numpy()
        lengths = steady_periods(counts)
        ends = np.cumsum(lengths)
        totals = np.add.reduceat(counts, ends - lengths)
        return pd.DataFrame({
            "ntaname": rows["ntaname"].iloc[0], "first_month": months[ends - lengths], "last_month": months[ends - 1],
            "months": lengths, "crime_count": totals, "mean_count": totals / lengths,
        })

    schema = "ntaname string, first_month string, last_month string, months int, crime_count long, mean_count double"
    return series.select("ntaname", "year_month", "crime_count").groupBy("ntaname").applyInPandas(split, schema)


def month_nowcast(reports: DataFrame) -> DataFrame:
    """Expected final complaints per offence month, from how earlier months grew with late reports.

    ``reports(cmplnt_fr_dt, rpt_dt)`` holds clean complaints.  Those without a real report date, or
    reported in a month before the offence's, are left out.
    """
    number = {c: F.year(strict_date(c)) * 12 + F.month(strict_date(c)) for c in ("cmplnt_fr_dt", "rpt_dt")}
    dated = reports.select(
        year_month(strict_date("cmplnt_fr_dt")).alias("year_month"), number["cmplnt_fr_dt"].alias("m"), number["rpt_dt"].alias("reported")
    ).where("reported >= m")
    # one row per pair of months from here on
    pairs = dated.groupBy("year_month", "m", "reported").agg(F.count("*").alias("n"))
    ends = F.broadcast(pairs.agg(F.max("reported").alias("last"), F.min("m").alias("first")))
    pairs = pairs.join(ends)
    delay, known = F.col("reported") - F.col("m"), F.col("last") - F.col("m") - 1

    def reached(start, name: str) -> DataFrame:
        """Reports of all months that were followed for d + 1 months, added up over the delays from ``start``."""
        return pairs.where(start <= known).select(F.explode(F.sequence(start, known)).alias("d"), "n").groupBy("d").agg(F.sum("n").alias(name))

    growth = reached(delay, "before").join(reached(F.greatest(delay - 1, F.lit(0)), "after"), "d")
    months = pairs.groupBy("year_month", "m", "last", "first").agg(F.sum("n").alias("reported_count"))
    ahead = (F.col("d") >= F.col("last") - F.col("m")) & (F.col("d") < F.col("last") - F.col("first"))
    # one row per month of delay; delays that nothing is known of change nothing
    grown = months.join(F.broadcast(growth), ahead, "left").groupBy("year_month", "reported_count")
    factor = F.coalesce(F.product(F.col("after") / F.col("before")), F.lit(1.0))
    return grown.agg(factor.alias("factor")).select("year_month", "reported_count", (F.col("reported_count") * F.col("factor")).alias("expected_count"))
