"""Operators over the type-2 move history.

"Person order" is the fixed order of a person's rows used by every
operator here: move_in_date, move_out_date, muni_code, street_code,
recorded_at, last_arrival_date, ascending with NULLs first. Together with
the person these are all the columns, so only exact copies tie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_midnight_micros
from cohortflow.operators.ordered import HOT_ROWS, ordered_scan
from cohortflow.params import OPEN_END

PERSON_ORDER = ["move_in_date", "move_out_date", "muni_code", "street_code", "recorded_at", "last_arrival_date"]


def previous_address(history: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every move with ``prev_muni_code`` / ``prev_street_code`` of the row
    just before it in person order (NULL on a person's first row), plus
    ``has_prev``. Repeats are kept."""
    return ordered_scan(history, "person_id", PERSON_ORDER, ["muni_code", "street_code"], hot_rows=hot_rows)


def domestic_codes(municipalities: DataFrame) -> DataFrame:
    """The municipality codes that count as domestic."""
    return municipalities.where(F.col("is_domestic")).select(F.col("muni_code").alias("_domestic_code")).distinct()


def from_abroad(moves: DataFrame, municipalities: DataFrame, code_col: str = "prev_muni_code") -> DataFrame:
    """Rows whose ``code_col`` is not NULL and not a domestic code. A code
    missing from the code list counts as abroad."""
    domestic = domestic_codes(municipalities)
    return moves.where(F.col(code_col).isNotNull()).join(domestic, F.col(code_col) == F.col("_domestic_code"), "left_anti")


def arrivals_from_abroad(prev: DataFrame, municipalities: DataFrame, target_muni: str = "0751") -> DataFrame:
    """Moves into ``target_muni`` whose previous address was abroad (the
    previous street is not tested)."""
    return from_abroad(prev.where(F.col("muni_code") == target_muni), municipalities)


def city_entries(history: DataFrame, target_muni: str = "0751", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rows that enter ``target_muni``: a row there whose preceding row is
    absent or elsewhere (a NULL code counts as elsewhere). Moves inside the
    city are not entries."""
    prev = ordered_scan(history.select("person_id", *PERSON_ORDER), "person_id", PERSON_ORDER, ["muni_code"], hot_rows=hot_rows)
    return prev.where(
        (F.col("muni_code") == target_muni)
        & (~F.col("has_prev") | F.col("prev_muni_code").isNull() | (F.col("prev_muni_code") != target_muni))
    )


def latest_arrival(history: DataFrame, target_muni: str = "0751", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per person with at least one entry: the latest entry date."""
    return (
        city_entries(history, target_muni, hot_rows)
        .groupBy("person_id")
        .agg(F.max("move_in_date").alias("last_arrival_date"))
    )


def residence_spells(history: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Maximal runs of consecutive rows (person order, repeats removed) with
    equal ``muni_code`` (NULLs equal), one row per spell."""
    distinct = history.dropDuplicates()
    runs = ordered_scan(
        distinct,
        "person_id",
        PERSON_ORDER,
        ["muni_code"],
        change=lambda cur, prev: ~cur["muni_code"].eqNullSafe(prev["muni_code"]),
        run_col="spell_no",
        hot_rows=hot_rows,
    )
    order = F.struct(*[F.col(c) for c in PERSON_ORDER])
    return runs.groupBy("person_id", "spell_no").agg(
        F.first("muni_code").alias("muni_code"),
        F.min_by("move_in_date", order).alias("spell_start"),
        F.max_by("move_out_date", order).alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("moves"),
    ).select("person_id", F.col("spell_no").cast("int").alias("spell_no"), "muni_code", "spell_start", "spell_end", "moves")


def open_address_conflicts(history: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """People with two or more distinct open addresses."""
    opened = history.where(F.col("move_out_date") == F.lit(open_end)).select("person_id", "move_in_date", "muni_code", "street_code").distinct()
    return (
        opened.groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("open_addresses"), F.max("move_in_date").alias("latest_open_move_in"))
        .where(F.col("open_addresses") >= 2)
    )


def interval_overlaps(history: DataFrame) -> DataFrame:
    """Per person, the number of unordered pairs of distinct, non-empty stays
    whose intervals share a day.

    No pairs are formed. For n non-empty stays, every pair overlaps except the
    pairs where one stay ends on or before the other starts, so
    ``pairs = n(n-1)/2 - sum over stays b of #{stays a: end(a) <= start(b)}``.
    The sum is a running count over the person's distinct dates, which bounds
    each window group by the number of calendar days, however many stays a
    person has.
    """
    stays = (
        history.select("person_id", "move_in_date", "move_out_date", "muni_code", "street_code")
        .distinct()
        .where(F.col("move_out_date") > F.col("move_in_date"))
    )
    n = stays.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    events = stays.select("person_id", F.col("move_in_date").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionByName(
        stays.select("person_id", F.col("move_out_date").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    )
    by_day = events.groupBy("person_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    w = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    disjoint = (
        by_day.withColumn("ended", F.sum("ends").over(w))
        .groupBy("person_id")
        .agg(F.sum(F.col("starts") * F.col("ended")).alias("disjoint"))
    )
    return (
        n.join(disjoint, "person_id")
        .select("person_id", F.expr("n * (n - 1) div 2 - disjoint").alias("overlap_pairs"))
        .where(F.col("overlap_pairs") > 0)
    )


def population_on_date(history: DataFrame, day: dt.date) -> DataFrame:
    """Distinct people per municipality whose interval covers ``day``."""
    return (
        history.where(F.col("muni_code").isNotNull() & (F.col("move_in_date") <= F.lit(day)) & (F.col("move_out_date") > F.lit(day)))
        .select("muni_code", "person_id")
        .distinct()
        .groupBy("muni_code")
        .agg(F.count(F.lit(1)).alias("residents"))
    )


def daily_population(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct residents per (day, municipality) for every day of
    ``[start, end]``, without expanding intervals into days.

    Per (person, municipality) the covering rows are summed into a coverage
    count that changes only on interval ends; the person is present while it
    is positive. Presence changes are then summed per (municipality, day) and
    accumulated, and only the constant stretches between change days are
    expanded, which is at most one row per day and municipality.
    """
    last = end + dt.timedelta(days=1)
    rows = history.where(
        F.col("muni_code").isNotNull()
        & (F.col("move_out_date") > F.col("move_in_date"))
        & (F.col("move_in_date") < F.lit(last))
        & (F.col("move_out_date") > F.lit(start))
    )
    clip_in = F.greatest(F.col("move_in_date"), F.lit(start))
    clip_out = F.least(F.col("move_out_date"), F.lit(last))
    deltas = rows.select("person_id", "muni_code", clip_in.alias("day"), F.lit(1).alias("d")).unionByName(
        rows.select("person_id", "muni_code", clip_out.alias("day"), F.lit(-1).alias("d"))
    )
    per_person = deltas.groupBy("person_id", "muni_code", "day").agg(F.sum("d").alias("d"))
    wp = Window.partitionBy("person_id", "muni_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = per_person.withColumn("cover", F.sum("d").over(wp))
    wl = Window.partitionBy("person_id", "muni_code").orderBy("day")
    presence = cover.withColumn("was", F.coalesce(F.lag("cover").over(wl), F.lit(0))).select(
        "muni_code",
        "day",
        (F.when(F.col("cover") > 0, 1).otherwise(0) - F.when(F.col("was") > 0, 1).otherwise(0)).alias("d"),
    )
    per_muni = presence.where(F.col("d") != 0).groupBy("muni_code", "day").agg(F.sum("d").alias("d"))
    wm = Window.partitionBy("muni_code").orderBy("day")
    level = per_muni.withColumn("residents", F.sum("d").over(wm.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "next_day", F.coalesce(F.lead("day").over(wm), F.lit(last))
    )
    return (
        level.where((F.col("residents") > 0) & (F.col("day") < F.lit(last)))
        .select("muni_code", "residents", F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day"))
        .select("day", "muni_code", F.col("residents").cast("long").alias("residents"))
    )


def municipality_flows(prev: DataFrame) -> DataFrame:
    """Yearly origin-destination counts of moves that have a preceding row."""
    return (
        prev.where(F.col("has_prev"))
        .groupBy(F.year("move_in_date").alias("year"), F.col("prev_muni_code").alias("from_muni"), F.col("muni_code").alias("to_muni"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def unknown_municipality_codes(history: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Codes used in the history that the code list does not hold."""
    known = municipalities.select(F.col("muni_code").alias("_known")).distinct()
    return (
        history.where(F.col("muni_code").isNotNull())
        .join(known, F.col("muni_code") == F.col("_known"), "left_anti")
        .groupBy("muni_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("person_id").alias("persons"),
            F.min("move_in_date").alias("first_seen"),
            F.max("move_in_date").alias("last_seen"),
        )
    )


def recording_delay_days(history: DataFrame) -> DataFrame:
    """``delay_days``: fractional days from midnight of the move to its recording."""
    return history.withColumn(
        "delay_days",
        (F.unix_micros(F.col("recorded_at")) - utc_midnight_micros("move_in_date")) / F.lit(86_400_000_000.0),
    )
