"""Calendar columns, generated holidays and holiday flags."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import settings


def calendar_parts(date: str = "date") -> list[Column]:
    """The 14 calendar features of a date; weekday is 0 = Monday, the year is the calendar year."""
    d = F.col(date)
    wd = F.weekday(d)
    month = F.month(d)
    two_pi = 2 * math.pi
    return [
        F.year(d).alias("year"),
        month.alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        wd.alias("weekday"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.quarter(d).alias("quarter"),
        (wd == 0).cast("int").alias("is_monday"),
        (wd >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) <= 15).cast("int").alias("is_first_half_month"),
        F.sin(wd * two_pi / 7).alias("weekday_sin"),
        F.cos(wd * two_pi / 7).alias("weekday_cos"),
        F.sin(month * two_pi / 12).alias("month_sin"),
        F.cos(month * two_pi / 12).alias("month_cos"),
    ]


def interval_flag(date: str, start, end) -> Column:
    """1 inside the inclusive window [start, end], else 0."""
    return F.col(date).between(F.lit(start), F.lit(end)).cast("int")


def step_flag(date: str, since) -> Column:
    """1 from ``since`` onward, else 0."""
    return (F.col(date) >= F.lit(since)).cast("int")


def day_type(is_holiday: Column, date: Column) -> Column:
    """'holiday', else 'weekend' on Saturday or Sunday, else 'workday'."""
    return (
        F.when(is_holiday, F.lit("holiday"))
        .when(F.weekday(date) >= 5, F.lit("weekend"))
        .otherwise(F.lit("workday"))
    )


# Easter Sunday by the anonymous Gregorian algorithm, in integer column arithmetic over `y`.
_EASTER_STEPS = [
    ("e_a", "y % 19"),
    ("e_b", "y div 100"),
    ("e_c", "y % 100"),
    ("e_d", "e_b div 4"),
    ("e_e", "e_b % 4"),
    ("e_f", "(e_b + 8) div 25"),
    ("e_g", "(e_b - e_f + 1) div 3"),
    ("e_h", "(19 * e_a + e_b - e_d - e_g + 15) % 30"),
    ("e_i", "e_c div 4"),
    ("e_k", "e_c % 4"),
    ("e_l", "(32 + 2 * e_e + 2 * e_i - e_h - e_k) % 7"),
    ("e_m", "(e_a + 11 * e_h + 22 * e_l) div 451"),
    ("e_month", "(e_h + e_l - 7 * e_m + 114) div 31"),
    ("e_day", "(e_h + e_l - 7 * e_m + 114) % 31 + 1"),
]


def _easter_part(name: str) -> str:
    """One step of the Easter computation with every earlier step substituted in, so the month
    and the day are each a single expression over ``y``."""
    steps = dict(_EASTER_STEPS)
    expr = steps[name]
    for prior in reversed([n for n, _ in _EASTER_STEPS[: [n for n, _ in _EASTER_STEPS].index(name)]]):
        expr = re.sub(rf"\b{prior}\b", f"({_easter_part(prior)})", expr)
    return expr


def holiday_calendar(
    rules: DataFrame,
    first_year: int = settings.HOLIDAY_FIRST_YEAR,
    last_year: int = settings.HOLIDAY_LAST_YEAR,
    include_optional: bool = False,
) -> DataFrame:
    """Dated holidays from a rule table for the years ``first_year``..``last_year``.

    A 'fixed' rule gives (year, month, day); an 'easter' rule gives Easter Sunday plus
    ``easter_offset`` days. Rules apply between their nullable first and last years. The
    result is bounded by rules x years, so it is safe to broadcast.
    """
    kept = rules if include_optional else rules.where(~F.col("optional"))
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    cal = kept.withColumn("y", years).where(
        (F.col("first_year").isNull() | (F.col("y") >= F.col("first_year")))
        & (F.col("last_year").isNull() | (F.col("y") <= F.col("last_year")))
    )
    easter = F.make_date(F.col("y"), F.expr(_easter_part("e_month")), F.expr(_easter_part("e_day")))
    # A fixed rule needs a real calendar day; an incomplete or impossible one yields no date.
    first_of_month = F.when(F.col("month").between(1, 12), F.make_date(F.col("y"), F.col("month"), F.lit(1)))
    valid_day = F.col("day").between(F.lit(1), F.dayofmonth(F.last_day(first_of_month)))
    holiday_date = (
        F.when((F.col("kind") == "fixed") & valid_day, F.make_date(F.col("y"), F.col("month"), F.col("day")))
        .when(F.col("kind") == "easter", F.date_add(easter, F.col("easter_offset")))
    )
    return (
        cal.select(
            holiday_date.alias("holiday_date"),
            F.col("holiday_name"),
            F.col("y").alias("year"),
            F.col("scope"),
        )
        .where(F.col("holiday_date").isNotNull())
        .dropDuplicates(["holiday_date", "holiday_name"])
    )


def holiday_flag_table(holidays: DataFrame) -> DataFrame:
    """One row per date with independent is_holiday / is_holiday_eve / is_after_holiday flags.

    A holiday h marks h itself, h - 1 as an eve and h + 1 as the day after. Only dates with a
    flag set appear; join with a left join and fill 0.
    """
    days = holidays.select(F.col("holiday_date").alias("h")).distinct()
    offsets = F.explode(
        F.array(
            F.struct(F.col("h").alias("date"), F.lit(1).alias("hol"), F.lit(0).alias("eve"), F.lit(0).alias("after")),
            F.struct(F.date_sub("h", 1).alias("date"), F.lit(0).alias("hol"), F.lit(1).alias("eve"), F.lit(0).alias("after")),
            F.struct(F.date_add("h", 1).alias("date"), F.lit(0).alias("hol"), F.lit(0).alias("eve"), F.lit(1).alias("after")),
        )
    )
    return (
        days.select(offsets.alias("o"))
        .groupBy(F.col("o.date").alias("date"))
        .agg(
            F.max("o.hol").alias("is_holiday"),
            F.max("o.eve").alias("is_holiday_eve"),
            F.max("o.after").alias("is_after_holiday"),
        )
    )


def add_holiday_flags(df: DataFrame, holidays: DataFrame, date: str = "date") -> DataFrame:
    """Left-join the three holiday flags onto ``df`` by date; dates without a holiday get 0.

    The flag table is bounded by three rows per generated holiday, so it is broadcast.
    """
    flags = holiday_flag_table(holidays).withColumnRenamed("date", "_hdate")
    out = df.join(F.broadcast(flags), F.col(date) == F.col("_hdate"), "left").drop("_hdate")
    return out.fillna(0, subset=settings.HOLIDAY_FEATURES)
