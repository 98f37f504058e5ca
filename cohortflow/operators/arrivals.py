"""Reports over arrivals into the target city.

All of them start from one of two derived sets:

* ``arrivals_from_abroad``: moves into the city whose previous address (in
  person order) was abroad, repeats kept;
* ``city_entries``: moves into the city from anywhere else, moves inside the
  city excluded.

Both come from one skew-safe ``LAG`` over the whole history, so the reports
below are plain aggregates on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_date
from cohortflow.params import NO_FIXED_ADDRESS_STREETS


def missed_arrivals(arrivals: DataFrame, max_days: int = 30) -> DataFrame:
    """Arrivals recorded more than ``max_days`` whole days after the move, too
    late for any daily run's window."""
    delay = F.datediff(utc_date("recorded_at"), F.col("move_in_date"))
    return (
        arrivals.withColumn("delay_days", delay.cast("int"))
        .where(F.col("delay_days") > max_days)
        .select("person_id", "move_in_date", "recorded_at", "delay_days")
    )


def returning_residents(entries: DataFrame) -> DataFrame:
    """People with entries into the city on two or more distinct dates."""
    return (
        entries.groupBy("person_id")
        .agg(
            F.countDistinct("move_in_date").alias("entries"),
            F.min("move_in_date").alias("first_entry"),
            F.max("move_in_date").alias("last_entry"),
        )
        .where(F.col("entries") >= 2)
    )


def arrivals_by_origin_month(arrivals: DataFrame) -> DataFrame:
    """Per month and origin code: distinct (person, date) arrivals and persons.

    Distinct pairs are formed first by an aggregate on all three keys, so the
    shuffle carries at most one row per arrival, never a hot person's pile of
    repeats."""
    pairs = arrivals.select(F.trunc("move_in_date", "month").alias("month"), "prev_muni_code", "person_id", "move_in_date").distinct()
    return pairs.groupBy("month", "prev_muni_code").agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("person_id").alias("persons")
    )


def no_fixed_address_arrivals(arrivals: DataFrame, streets=NO_FIXED_ADDRESS_STREETS) -> DataFrame:
    """Monthly arrivals from abroad whose previous street was NULL or a
    no-fixed-address code, by that street code (NULL kept as a value)."""
    rows = arrivals.where(F.col("prev_street_code").isNull() | F.col("prev_street_code").isin(*streets))
    pairs = rows.select(F.trunc("move_in_date", "month").alias("month"), "prev_street_code", "person_id", "move_in_date").distinct()
    return pairs.groupBy("month", "prev_street_code").agg(F.count(F.lit(1)).alias("arrivals"))


def top_origins(arrivals: DataFrame, top_n: int = 10) -> DataFrame:
    """Per year, the ``top_n`` origin codes by arrival rows (ties by code).

    The ranking window runs over one row per (year, code) after the count,
    so its groups are as small as the code list."""
    counts = arrivals.groupBy(F.year("move_in_date").alias("year"), "prev_muni_code").agg(F.count(F.lit(1)).alias("arrivals"))
    w = Window.partitionBy("year").orderBy(F.col("arrivals").desc(), F.col("prev_muni_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("year", F.col("rank").cast("int").alias("rank"), "prev_muni_code", "arrivals")
    )


def arrival_retention(entries: DataFrame, history: DataFrame, target_muni: str = "0751", days_after: int = 90) -> DataFrame:
    """Per entry month: entries (distinct person and date), how many still
    live in the city ``days_after`` days later, and the share.

    An entry on day d is retained when some city stay of the person covers
    d + days_after. Rather than pairing entries with stays, each person's
    stays become +1/-1 coverage changes per day and the probe days are merged
    into the same per-person sequence; a running sum gives the coverage at
    each probe. Both sides are first reduced to one row per (person, day), so
    a window group holds at most one row per calendar day and kind however
    many rows a person has.
    """
    ent = entries.select("person_id", "move_in_date").distinct()
    stays = (
        history.where((F.col("muni_code") == target_muni) & (F.col("move_out_date") > F.col("move_in_date")))
        .select("person_id", "move_in_date", "move_out_date")
        .distinct()
    )
    deltas = stays.select("person_id", F.col("move_in_date").alias("day"), F.lit(1).alias("d")).unionByName(
        stays.select("person_id", F.col("move_out_date").alias("day"), F.lit(-1).alias("d"))
    )
    changes = deltas.groupBy("person_id", "day").agg(F.sum("d").alias("d")).withColumn("kind", F.lit(0))
    probes = ent.select("person_id", F.date_add("move_in_date", days_after).alias("day")).distinct()
    probes = probes.withColumn("d", F.lit(0).cast("long")).withColumn("kind", F.lit(1))
    w = Window.partitionBy("person_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = (
        changes.unionByName(probes)
        .withColumn("cover", F.sum("d").over(w))
        .where((F.col("kind") == 1) & (F.col("cover") > 0))
        .select("person_id", F.date_sub("day", days_after).alias("move_in_date"), F.lit(1).alias("_kept"))
    )
    return (
        ent.join(covered, ["person_id", "move_in_date"], "left")
        .groupBy(F.trunc("move_in_date", "month").alias("entry_month"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count("_kept").alias("retained"))
        .withColumn("share", F.col("retained") / F.col("entries"))
    )
