"""Daily revenue views of billed items.

Items landed twice share an ``item_id`` and are identical. The daily views aggregate in three
hash steps: item (collapses copies; every item of an encounter carries the encounter's facility
and entry date), encounter (one row per encounter, so distinct encounters become a plain count),
then day. The first shuffle is uniform on the item and makes tasks of bounded size; the later ones
move only partial aggregates, so a facility, day or encounter holding a large share of the rows
never lands whole in one task. The heavy ``item_code`` is never a key, and no step needs a
sort-based aggregate or an expand of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.series import date_spine, densify

MONEY_SUM = "decimal(28,2)"
ITEMS_PER_TASK = 500_000


def unique_items(items: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of billing items with landed copies (same ``item_id``) collapsed.

    Copies are identical, so a hash distinct over (item_id, cols) keeps one row per item.
    """
    return items.select("item_id", *[c for c in cols if c != "item_id"]).distinct()


def spread_items(items: DataFrame, cols: Sequence[str], rows_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """The ``cols`` of billing items, dealt by ``item_id`` over tasks of about ``rows_per_task`` rows.

    Nearly every item is distinct, so aggregating by item keeps all rows of a task in memory. Its
    share must not grow with the table.
    """
    return items.select("item_id", *cols).repartition(max(1, -(-items.count() // rows_per_task)), "item_id")


def _money_sum(cond: Column | None = None) -> Column:
    amount = F.col("amount") if cond is None else F.when(cond, F.col("amount"))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def facility_bounds(items: DataFrame) -> DataFrame:
    """First and last entry date per facility over all its items (copies do not change them,
    so this reads the raw items without the dedup shuffle)."""
    return items.groupBy("facility_id").agg(F.min("entry_date").alias("first"), F.max("entry_date").alias("last"))


def daily_revenue(items: DataFrame, groups: Sequence[str] = settings.REVENUE_GROUPS) -> DataFrame:
    """Per facility and date from first to last entry date: total, encounters, items, ticket and
    one amount column per revenue group; empty days carry zeros and a NULL ticket."""
    keys = ["facility_id", "entry_date", "encounter_id"]
    per_item = spread_items(items, [*keys, "revenue_group", "amount"]).groupBy(*keys, "item_id", "revenue_group").agg(F.first("amount").alias("amount"))
    per_encounter = per_item.groupBy(*keys).agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("items"),
        *[F.sum(F.when(F.col("revenue_group") == g, F.col("amount"))).alias(f"amount_{g}") for g in groups],
    )
    money = ["total"] + [f"amount_{g}" for g in groups]
    daily = per_encounter.groupBy("facility_id", F.col("entry_date").alias("date")).agg(
        *[F.sum(c).alias(c) for c in money],
        F.count(F.lit(1)).alias("encounters"),
        F.sum("items").alias("items"),
    )
    out = densify(daily, ["facility_id"], [*money, "encounters", "items"], fill=None)
    out = out.fillna(0, subset=["encounters", "items"])
    for c in money:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM))
    ticket = F.try_divide(F.col("total").cast("double"), F.col("encounters").cast("double"))
    return out.select(
        "facility_id", "date", "total", "encounters", "items", ticket.alias("ticket"),
        *[f"amount_{g}" for g in groups],
    )


def segment_of(encounter_type: Column, mapping: dict[str, str] = settings.SEGMENTS) -> Column:
    """Segment code of an encounter type compared exactly as stored; NULL for other types."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, encounter_type)


def revenue_panel(items: DataFrame, mapping: dict[str, str] = settings.SEGMENTS) -> DataFrame:
    """Daily revenue per facility and segment on the facility's full date range (taken over
    items of every type); absent (segment, date) combinations are zero."""
    keys = ["facility_id", "segment", "entry_date", "encounter_id"]
    seg = items.withColumn("segment", segment_of(F.col("encounter_type"), mapping)).where(F.col("segment").isNotNull())
    per_item = spread_items(seg, [*keys, "care_unit", "amount"]).groupBy(*keys, "item_id", "care_unit").agg(F.first("amount").alias("amount"))
    icu = F.col("care_unit").startswith(settings.ICU_PREFIX)
    per_encounter = per_item.groupBy(*keys).agg(
        F.sum("amount").alias("total"),
        F.sum(F.when(icu, F.col("amount"))).alias("icu_amount"),
        F.max(F.when(icu, 1).otherwise(0)).alias("has_icu"),
        F.sum(F.when(F.col("care_unit") == settings.SURGERY_UNIT, F.col("amount"))).alias("surgery_amount"),
        F.sum(F.when(F.col("care_unit") == settings.HEMODYNAMICS_UNIT, F.col("amount"))).alias("hemodynamics_amount"),
    )
    money = ["total", "icu_amount", "surgery_amount", "hemodynamics_amount"]
    daily = per_encounter.groupBy("facility_id", "segment", F.col("entry_date").alias("date")).agg(
        *[F.sum(c).alias(c) for c in money],
        F.count(F.lit(1)).alias("encounters"),
        F.sum("has_icu").cast("bigint").alias("icu_encounters"),
    )
    segments = F.array(*[F.lit(s) for s in mapping.values()])
    bounds = facility_bounds(items).withColumn("segment", F.explode(segments))
    spine = date_spine(bounds, ["facility_id", "segment"])
    out = spine.join(daily, ["facility_id", "segment", "date"], "left")
    for c in money:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM))
    out = out.fillna(0, subset=["encounters", "icu_encounters"])
    return out.select(
        "facility_id", "segment", "date", "total", "encounters", "icu_amount", "icu_encounters",
        "surgery_amount", "hemodynamics_amount",
    )


def revenue_by_category(items: DataFrame, category: str = "specialty") -> DataFrame:
    """Per facility, entry date and non-null category: total and distinct encounters."""
    items = unique_items(items.where(F.col(category).isNotNull()), ["facility_id", "entry_date", "encounter_id", category, "amount"])
    return items.groupBy("facility_id", F.col("entry_date").alias("date"), category).agg(
        F.sum("amount").cast(MONEY_SUM).alias("total"),
        F.count_distinct("encounter_id").alias("encounters"),
    )


def top_categories(totals: DataFrame, keys: Sequence[str], category: str, n: int) -> DataFrame:
    """The ``n`` largest totals per key, rank 1 = largest, ties by category code points."""
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("total"), F.asc(category))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
