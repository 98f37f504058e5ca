"""Reports over the move history, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import arrivals as arr
from cohortflow.operators import history as hist
from cohortflow.operators import known
from cohortflow.operators.receipts import approx_quantiles
from cohortflow.operators.residents import current_residents
from cohortflow.params import CampaignParams
from cohortflow.session import stored
from cohortflow.sources.tables import scan_move_history, scan_municipalities, scan_residents

TARGET_MUNI = "0751"


def _prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.previous_address(scan_move_history(spark, tables_dir))


def previous_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move with the municipality and street lived at just before it."""
    return _prev(spark, tables_dir).select(
        "person_id", "move_in_date", "move_out_date", "muni_code", "street_code", "recorded_at", "prev_muni_code", "prev_street_code"
    )


def _arrivals(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI) -> DataFrame:
    return hist.arrivals_from_abroad(_prev(spark, tables_dir), scan_municipalities(spark, tables_dir), target_muni)


def arrivals_from_abroad(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI) -> DataFrame:
    """Every move into the target city whose previous address was abroad."""
    return _arrivals(spark, tables_dir, target_muni).select("person_id", "move_in_date", "prev_muni_code", "prev_street_code", "recorded_at")


def latest_arrival(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI) -> DataFrame:
    """Each person's latest entry into the target city, derived from the moves."""
    return hist.latest_arrival(scan_move_history(spark, tables_dir), target_muni)


def last_arrival_audit(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI) -> DataFrame:
    """People whose stored latest-arrival date disagrees with the derived one.

    The stored values are reduced per person to min, max, NULL count and a
    per-value flag first, so the comparison joins one row per person."""
    history = scan_move_history(spark, tables_dir)
    derived = hist.latest_arrival(history, target_muni).withColumnRenamed("last_arrival_date", "derived")
    stored = history.groupBy("person_id", "last_arrival_date").agg(F.count(F.lit(1)).alias("_n"))
    joined = stored.join(derived, "person_id", "left")
    differs = ~F.col("last_arrival_date").eqNullSafe(F.col("derived"))
    return (
        joined.groupBy("person_id")
        .agg(
            F.first("derived", ignorenulls=True).alias("derived"),
            F.min("last_arrival_date").alias("stored_min"),
            F.max("last_arrival_date").alias("stored_max"),
            F.sum(F.when(F.col("last_arrival_date").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_rows"),
            F.bool_or(differs).alias("_differs"),
        )
        .where(F.col("_differs"))
        .drop("_differs")
    )


def missed_arrivals(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """Arrivals from abroad recorded too late for any daily run."""
    return arr.missed_arrivals(_arrivals(spark, tables_dir), max_days)


def returning_residents(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI) -> DataFrame:
    """People who entered the target city on two or more dates."""
    return arr.returning_residents(hist.city_entries(scan_move_history(spark, tables_dir), target_muni))


def open_address_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with more than one open address."""
    return hist.open_address_conflicts(scan_move_history(spark, tables_dir))


def interval_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the number of overlapping pairs of stays."""
    return hist.interval_overlaps(scan_move_history(spark, tables_dir))


def residence_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive moves within one municipality collapsed into spells."""
    return hist.residence_spells(scan_move_history(spark, tables_dir))


def population_on_date(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Residents per municipality on one day."""
    return hist.population_on_date(scan_move_history(spark, tables_dir), day)


def daily_population_series(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 4, 30)
) -> DataFrame:
    """Residents per municipality for every day of a period."""
    return hist.daily_population(scan_move_history(spark, tables_dir), start, end)


def municipality_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly origin-destination counts of moves."""
    return hist.municipality_flows(_prev(spark, tables_dir))


def unknown_municipality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used in the history that the code list does not know."""
    return hist.unknown_municipality_codes(scan_move_history(spark, tables_dir), scan_municipalities(spark, tables_dir))


def top_origins(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Per year, the places abroad most arrivals came from."""
    return arr.top_origins(_arrivals(spark, tables_dir), top_n)


def arrivals_by_origin_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals from abroad by origin code."""
    return arr.arrivals_by_origin_month(_arrivals(spark, tables_dir))


def no_fixed_address_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals from abroad from no fixed street."""
    return arr.no_fixed_address_arrivals(_arrivals(spark, tables_dir))


def arrival_retention(spark: SparkSession, tables_dir: str, target_muni: str = TARGET_MUNI, days_after: int = 90) -> DataFrame:
    """Per entry month, how many entrants still live in the city later."""
    history = scan_move_history(spark, tables_dir)
    return arr.arrival_retention(hist.city_entries(history, target_muni), history, target_muni, days_after)


def move_history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct move history row once (NULLs equal)."""
    return scan_move_history(spark, tables_dir).dropDuplicates()


def cohort_as_known(
    spark: SparkSession, tables_dir: str, p: CampaignParams = CampaignParams(), start: dt.date = dt.date(2024, 3, 1), end: dt.date = dt.date(2024, 4, 30)
) -> DataFrame:
    """Everyone due a letter on each day of a period, by what was known on
    that day or by what is known now, with the arrival that each found. An
    arrival recorded too late was not found then; a departure recorded too
    late is one that only hindsight knows."""
    moves = stored(spark, known.moves_by_news(scan_move_history(spark, tables_dir), p, start, end), "moves_by_news")
    arrivals = known.arrivals_judged(moves, scan_municipalities(spark, tables_dir), p)
    due = known.due_days_judged(arrivals, current_residents(scan_residents(spark, tables_dir)), p)
    found = [F.max(F.when(F.col("view") == view, F.col("arrival_date"))).alias(f"arrival_{view}") for view in ("then", "now")]
    return due.groupBy("as_of", "person_id").agg(*found)


def approx_distinct_movers(spark: SparkSession, tables_dir: str, log_entries: int = 16) -> DataFrame:
    """Approximate distinct people moving into each municipality per year: a
    theta sketch per group, exact up to 2 ** ``log_entries`` people and within
    about 0.4 percent beyond."""
    history = scan_move_history(spark, tables_dir).where(F.col("muni_code").isNotNull())
    sketch = F.theta_sketch_agg("person_id", F.lit(log_entries))
    return history.groupBy(F.year("move_in_date").alias("year"), "muni_code").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_persons"))


def approx_recording_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the recording delay per municipality."""
    history = hist.recording_delay_days(scan_move_history(spark, tables_dir).where(F.col("muni_code").isNotNull()))
    return approx_quantiles(history, "muni_code", "delay_days", "moves")
