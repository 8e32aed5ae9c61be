"""Readings over time: weekly signal per cell, occupied cells per period, and late arrivals.

All dates are UTC, whatever the session's time zone. A timestamp in 1970 comes from a
device clock that was reset.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.operators.cells import CELL, LABEL
from hexsignal.operators.readings import RAW_RSRP, READING_KEY, parsed_rsrp, valid_position

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_US).cast("int"))


def monday(date: Column) -> Column:
    """Monday of a date's week."""
    return F.date_sub(date, F.weekday(date))


def dated(ts: Column) -> Column:
    """Whether a reading's time is known: neither NULL nor in 1970."""
    return F.coalesce(F.year(utc_date(ts)) != 1970, F.lit(False))


# -- signal per cell and week ---------------------------------------------------

def cell_signal_trend(readings: DataFrame) -> DataFrame:
    """Mean signal of each cell and week, beside that of the cell's latest earlier week with readings."""
    week = readings.where(dated(F.col("timestamp"))).groupBy(CELL, monday(utc_date(F.col("timestamp"))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("rsrp").alias(LABEL))
    # A cell has one row per week here, however many readings it holds.
    earlier = Window.partitionBy(CELL).orderBy("week_start")
    return week.select("*", F.lag("week_start").over(earlier).alias("previous_week_start"),
                       F.lag(LABEL).over(earlier).alias(f"previous_{LABEL}")).withColumn(
        "change_db", F.col(LABEL) - F.col(f"previous_{LABEL}"))


# -- occupied cells per period ----------------------------------------------------

def daily_cell_sketches(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable sketch of occupied cells per date: 16 KB at most, whatever the number of readings."""
    day = utc_date(F.col("timestamp")).alias("date")
    return readings.where("timestamp is not null").groupBy(day).agg(F.hll_sketch_agg(CELL, lg_k).alias("sketch"))


def occupied_cells(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated number of distinct cells with readings from ``first`` to ``last``, both included.

    Reads the daily sketches alone. Without readings in the range there is no row.
    """
    days = sketches
    if first is not None:
        days = days.where(F.col("date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("date") <= F.lit(last))
    return (days.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_cells_estimate"))
            .where("first_date is not null"))


def cell_sketch_rollup(sketches: DataFrame) -> DataFrame:
    """Estimated distinct cells of every day, week, month and of all dates, from the daily sketches alone."""
    date = F.col("date")

    def period(grain: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), first.alias("first_date"), last.alias("last_date"))

    month = F.trunc("date", "month")
    periods = F.explode(F.array(period("day", date, date), period("week", monday(date), F.date_add(monday(date), 6)),
                                period("month", month, F.last_day("date"))))
    calendar = (sketches.select(periods.alias("p"), "sketch").groupBy("p.grain", "p.first_date", "p.last_date")
                .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_cells_estimate")))
    return calendar.unionByName(occupied_cells(sketches).withColumn("grain", F.lit("all")))


# -- late arrivals ----------------------------------------------------------------

def first_arrivals(raw: DataFrame) -> DataFrame:
    """Each distinct usable reading with the time of its first upload."""
    usable = parsed_rsrp(F.col(RAW_RSRP)).isNotNull() & valid_position(F.col("LATITUDE"), F.col("LONGITUDE"))
    return raw.where(usable).groupBy(
        *[F.col(c).alias(k) for c, k in zip(("LATITUDE", "LONGITUDE", "ED_TIMESTAMP"), READING_KEY)]).agg(
        F.min("ED_UPLOADED_AT").alias("arrived"))


def occurring_percentiles(values: DataFrame, by: str, value: str, percents: Sequence[int], width: int) -> DataFrame:
    """Per group, for each percentage the smallest value that so many of its values do not exceed.

    Exact and not interpolated; returns (``by``, percent, ``value``). No task gathers a group:
    counts of ranges ``width`` wide tell in which range the value lies, and only distinct
    values of that range are looked at one by one.
    """
    part = F.floor(F.col(value) / width).alias("part")
    values = values.select(by, value, part)
    counts = values.groupBy(by, "part").agg(F.count(F.lit(1)).alias("n"))
    up_to, whole = Window.partitionBy(by).orderBy("part"), Window.partitionBy(by)
    ranked = counts.select(by, "part", "n", F.sum("n").over(up_to).alias("upto"), F.sum("n").over(whole).alias("all"))
    ranked = ranked.select("*", F.explode(F.array(*map(F.lit, percents))).alias("percent"))
    rank = F.expr("(percent * `all` + 99) div 100")
    chosen = ranked.select(by, "part", "percent", (rank - (F.col("upto") - F.col("n"))).alias("rank"), "n").where(
        "rank between 1 and n").drop("n")
    inside = values.join(chosen, [by, "part"]).groupBy(by, "percent", "rank", value).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(by, "percent").orderBy(value)).alias("upto")
    return (inside.select(by, "percent", "rank", value, so_far).where("upto >= rank")
            .groupBy(by, "percent").agg(F.min(value).alias(value)))


def reading_freshness(arrivals: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per upload date: readings that arrived, those without a known time, and how many were late by how much."""
    delay = F.unix_micros("arrived") - F.unix_micros("timestamp")
    known = dated(F.col("timestamp"))
    rows = arrivals.select(utc_date(F.col("arrived")).alias("upload_date"), (~known).alias("undated"),
                           F.when(known & (delay >= late_hours * HOUR_US), delay).alias("late"))
    days = rows.groupBy("upload_date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if("undated").alias("n_undated"), F.count("late").alias("n_late"),
        F.max("late").alias("longest"))
    at = occurring_percentiles(rows.where("late is not null"), "upload_date", "late", (50, 99), MINUTE_US)
    at = at.groupBy("upload_date").agg(*[F.max(F.when(F.col("percent") == p, F.col("late"))).alias(f"p{p}") for p in (50, 99)])
    return days.join(at, "upload_date", "left").select(
        "upload_date", "n_readings", "n_undated", "n_late", (F.col("p50") / HOUR_US).alias("median_hours_late"),
        (F.col("p99") / HOUR_US).alias("p99_hours_late"), (F.col("longest") / HOUR_US).alias("max_hours_late"))
