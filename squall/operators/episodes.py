"""Episode records, yearly losses, escalation forecasts and refreshed damage labels of processed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.features import stratified_split
from squall.sources.ingest import TIER_CATASTROPHIC, TIER_HIGH, TIER_LOW, TIER_MEDIUM

# Tiers by label, from 0.
LABELLED_TIERS = [TIER_LOW, TIER_MEDIUM, TIER_HIGH, TIER_CATASTROPHIC]


def episode_impacts(events: DataFrame) -> DataFrame:
    """One record for each episode: extent, variety, damage, casualties and the costliest event.

    All measures merge on the map side; an episode's sets hold labels, never events.
    """
    costly = F.when(F.col("TOTAL_DAMAGE") > 0, F.struct("TOTAL_DAMAGE", -F.col("EVENT_ID")))
    return events.where("EPISODE_ID is not null").groupBy("EPISODE_ID").agg(
        F.count("*").alias("n_events"), F.size(F.collect_set("EVENT_TYPE")).cast("long").alias("n_types"),
        F.array_sort(F.collect_set("STATE")).alias("states"), F.min("BEGIN_DATE_TIME").alias("first_begin"),
        F.max("END_DATE_TIME").alias("last_end"), F.sum("TOTAL_DAMAGE").alias("total_damage"), F.sum("TOTAL_DEATHS").alias("total_deaths"),
        F.sum("TOTAL_INJURIES").alias("total_injuries"), F.max_by("EVENT_ID", costly).alias("costliest_event"))


def annual_loss_by_state(events: DataFrame, share: float = 0.9) -> DataFrame:
    """Mean, high and worst yearly damage of each state; a year of the table without events of the state counts as 0."""
    yearly = events.where("YEAR is not null").groupBy("STATE", "YEAR").agg(F.sum("TOTAL_DAMAGE").alias("loss"))
    years = sorted(r["YEAR"] for r in yearly.select("YEAR").distinct().collect())  # calendar years
    if not years:
        years = [0]
    by_year = yearly.where("STATE is not null").groupBy("STATE").agg(F.map_from_entries(F.collect_list(F.struct("YEAR", "loss"))).alias("m"))
    all_years = F.array(*map(F.lit, years))
    losses = by_year.select("STATE", F.transform(all_years, lambda y: F.coalesce(F.try_element_at("m", y), F.lit(0.0))).alias("losses"))
    ordered, place = F.array_sort("losses"), share * (len(years) - 1)
    low, high = F.get(ordered, F.lit(int(place))), F.get(ordered, F.lit(min(int(place) + 1, len(years) - 1)))
    worst = F.array_max("losses")
    return losses.select(
        "STATE", F.lit(len(years)).cast("long").alias("n_years"), F.size(F.filter("losses", lambda x: x > 0)).cast("long").alias("years_with_damage"),
        (F.aggregate("losses", F.lit(0.0), lambda a, x: a + x) / len(years)).alias("mean_annual_damage"),
        (low + (high - low) * (place - int(place))).alias("p90_annual_damage"),
        F.element_at(all_years, F.array_position("losses", worst).cast("int")).cast("int").alias("worst_year"), worst.alias("worst_year_damage"))


def escalation_backtest(events: DataFrame, pairs: DataFrame, last_past_year: int = 2018) -> DataFrame:
    """Hits of two forecasts of the next event type, learnt from episodes up to a year and tested on later ones.

    ``pairs``: (EPISODE_ID, v0, v1), adjacent types of an episode. ``forecast`` is the type that most often followed, ``baseline`` the
    commonest type to follow anything. After the first count, tables hold at most a row for each pair of types.
    """
    began = events.where("EPISODE_ID is not null and EVENT_TYPE is not null").groupBy("EPISODE_ID").agg(
        (F.year(F.min("BEGIN_DATE_TIME")) <= last_past_year).alias("past"))
    counts = pairs.where("v0 <> v1").join(began, "EPISODE_ID").groupBy("past", "v0", "v1").agg(F.count("*").alias("n"))
    past, later = counts.where("past"), counts.where("not past")
    follows = past.groupBy("v0").agg(F.min_by("v1", F.struct(-F.col("n"), F.col("v1"))).alias("forecast"))
    ends = [r["v1"] for r in past.groupBy("v1").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "v1").limit(2).collect()] + [None, None]
    # A type never escalates to itself: where it is the commonest, the second takes its place.
    baseline = F.when(F.col("v0") == F.lit(ends[0]), F.lit(ends[1])).otherwise(F.lit(ends[0])).cast("string")
    told = later.join(follows, "v0", "left").withColumn("baseline", baseline)
    hits = [F.sum(F.when(F.col("v1") == F.col(name), F.col("n")).otherwise(0)).alias(f"{name}_hits") for name in ("forecast", "baseline")]
    return told.groupBy(F.col("v0").alias("from_type"), "forecast", "baseline").agg(F.sum("n").alias("n_pairs"), *hits)


def refresh_labels(stored: DataFrame, events: DataFrame, seed: int = 42) -> DataFrame:
    """Stored labels beside those of the present damage tiers; stored events keep their split, new ones are dealt by label.

    A fifth of the new events of each label goes to the test split, drawn by a hash of event and seed.
    """
    tiers = F.array(*map(F.lit, LABELLED_TIERS))
    present = events.select(F.col("EVENT_ID").alias("event_id"), F.nullif(F.array_position(tiers, F.col("DAMAGE_CLASS")).cast("int"), F.lit(0)).alias("p"))
    present = present.where("p is not null").select("event_id", (F.col("p") - 1).alias("new_label"))
    both = stored.select("event_id", F.col("label").alias("old_label"), "split", F.lit(True).alias("known")).join(present, "event_id", "full")
    both = both.where("old_label is not null or new_label is not null")
    change = (F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed")
              .when(F.col("old_label") == F.col("new_label"), "same").otherwise("changed"))
    both = both.withColumn("change", change)
    fresh = both.where("known is null").select(F.col("event_id").alias("EVENT_ID"), F.col("new_label").alias("label"))
    if not fresh.isEmpty():
        dealt = stratified_split(fresh, seed=seed).select(F.col("EVENT_ID").alias("event_id"), F.col("split").alias("dealt"))
        both = both.join(dealt, "event_id", "left").withColumn("split", F.coalesce("split", "dealt"))
    return both.select("event_id", "old_label", "new_label", "change", "split")
