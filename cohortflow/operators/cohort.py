"""Cohort selection: who is due a welcome letter on a given day.

A candidate pairs a person snapshot row with an open address row in the
target city whose latest arrival date falls in the arrival window. The
person's whole history is then narrowed to candidates (never by date or
municipality, so ``LAG`` still sees every earlier move) and the move dated on
the arrival must come from abroad and from a fixed street.

The same plan also answers a whole range of run days at once: a candidate
whose arrival is ``a`` is due on every ``as_of`` in ``[a + min_days, a +
max_days]``, and the arrival-move test does not depend on the run day, so a
backfill is one plan with a final explode rather than one query per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.history import PERSON_ORDER, from_abroad
from cohortflow.operators.ordered import HOT_ROWS, ordered_scan
from cohortflow.operators.sizing import crowded_keys, expand_copies, join_spread
from cohortflow.params import CampaignParams


def window_bounds(as_of: dt.date, min_days: int, max_days: int) -> tuple[dt.date, dt.date]:
    """Earliest and latest arrival date due on ``as_of``."""
    return as_of - dt.timedelta(days=max_days), as_of - dt.timedelta(days=min_days)


def current_residence(history: DataFrame, p: CampaignParams, earliest: dt.date, latest: dt.date) -> DataFrame:
    """Open address rows in the target city with the latest arrival in range."""
    return history.where(
        (F.col("move_out_date") == F.lit(p.open_end))
        & (F.col("muni_code") == p.target_muni)
        & F.col("last_arrival_date").between(F.lit(earliest), F.lit(latest))
    )


def eligibility_failures(p: CampaignParams) -> list[tuple[str, Column]]:
    """The person rules in the order they are tested, each as (reason, failed)."""
    return [
        ("missing", F.col("is_missing").isNull() | (F.col("is_missing") != 0)),
        ("dead", F.col("death_date").isNotNull()),
        ("minor", F.col("age").isNull() | (F.col("age") < p.min_age)),
        ("home_origin", F.col("origin_code").isNull() | (F.col("origin_code") == p.home_origin)),
    ]


def eligible_residents(residents: DataFrame, p: CampaignParams) -> DataFrame:
    """People not missing, alive, adult and of foreign origin (NULL fails)."""
    ok = (F.col("is_missing") == 0) & F.col("death_date").isNull() & (F.col("age") >= p.min_age) & (F.col("origin_code") != p.home_origin)
    return residents.where(ok)


def candidates(residents: DataFrame, history: DataFrame, p: CampaignParams, earliest: dt.date, latest: dt.date) -> DataFrame:
    """Every eligible snapshot row paired with every qualifying open row."""
    current = current_residence(history, p, earliest, latest).select("person_id", F.col("last_arrival_date").alias("arrival_date"))
    people = eligible_residents(residents, p).select("person_id", "given_name")
    return people.join(current, "person_id")


def candidate_history(history: DataFrame, persons: DataFrame, crowded: list) -> DataFrame:
    """The whole history of the given persons (a semi-join, so a person with
    two open rows does not duplicate their history). The rows of a
    ``crowded`` person are never gathered in one task."""
    return join_spread(history, persons.select("person_id").distinct(), "person_id", "left_semi", crowded)


def arrival_moves(
    history: DataFrame, municipalities: DataFrame, p: CampaignParams, hot_rows: int = HOT_ROWS, crowded: list | None = None
) -> DataFrame:
    """Rows of ``history`` whose preceding row is abroad and on a fixed street:
    (person_id, move_in_date), one row per qualifying history row."""
    prev = ordered_scan(history, "person_id", PERSON_ORDER, ["muni_code", "street_code"], hot_rows=hot_rows, crowded=crowded)
    fixed = prev.where(F.col("prev_street_code").isNotNull() & ~F.col("prev_street_code").isin(*p.excluded_streets))
    return from_abroad(fixed, municipalities).select("person_id", "move_in_date")


def _open_rows(history: DataFrame, p: CampaignParams, earliest: dt.date, latest: dt.date) -> DataFrame:
    """(person_id, arrival_date, _open): qualifying open rows counted per date."""
    current = current_residence(history, p, earliest, latest)
    return current.groupBy("person_id", F.col("last_arrival_date").alias("arrival_date")).agg(F.count(F.lit(1)).alias("_open"))


def weighted_receivers_between(
    residents: DataFrame,
    history: DataFrame,
    municipalities: DataFrame,
    p: CampaignParams,
    earliest: dt.date,
    latest: dt.date,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Distinct receiver rows for arrivals in ``[earliest, latest]`` with
    ``n``, how many times each occurs: (person_id, given_name, arrival_date, n).

    A receiver row repeats once per snapshot row with that name, per open
    row with that arrival, and per qualifying move dated on it. Each side is
    counted on its own key first, so the joins pair distinct keys only
    (names of a person times arrival dates of a person) and a person with a
    pile of repeated rows never multiplies them inside one task."""
    open_rows = _open_rows(history, p, earliest, latest)
    people = eligible_residents(residents, p).groupBy("person_id", "given_name").agg(F.count(F.lit(1)).alias("_rows"))
    persons = people.select("person_id").distinct().join(open_rows.select("person_id").distinct(), "person_id")
    crowded = crowded_keys(history, "person_id", hot_rows)
    moves = (
        arrival_moves(candidate_history(history, persons, crowded), municipalities, p, crowded=crowded)
        .groupBy("person_id", F.col("move_in_date").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("_moves"))
    )
    dated = open_rows.join(moves, ["person_id", "arrival_date"])
    return people.join(dated, "person_id").select(
        "person_id", "given_name", "arrival_date", (F.col("_rows") * F.col("_open") * F.col("_moves")).alias("n")
    )


def expand_weighted(df: DataFrame) -> DataFrame:
    """One row per counted copy (``n``), spread over tasks for large counts."""
    return expand_copies(df, "n").drop("n", "_copy")


def receivers_between(
    residents: DataFrame,
    history: DataFrame,
    municipalities: DataFrame,
    p: CampaignParams,
    earliest: dt.date,
    latest: dt.date,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Receiver rows (person_id, given_name, arrival_date) for arrivals in
    ``[earliest, latest]``; repeats are kept."""
    return expand_weighted(weighted_receivers_between(residents, history, municipalities, p, earliest, latest, hot_rows))


def weighted_letter_receivers(
    residents: DataFrame, history: DataFrame, municipalities: DataFrame, p: CampaignParams, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Distinct receiver rows due on ``p.as_of`` with their count ``n``."""
    earliest, latest = window_bounds(p.as_of, p.min_days, p.max_days)
    return weighted_receivers_between(residents, history, municipalities, p, earliest, latest, hot_rows)


def letter_receivers(residents: DataFrame, history: DataFrame, municipalities: DataFrame, p: CampaignParams, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Everyone whose letter is due on ``p.as_of``."""
    earliest, latest = window_bounds(p.as_of, p.min_days, p.max_days)
    return receivers_between(residents, history, municipalities, p, earliest, latest, hot_rows)


def due_days(df: DataFrame, p: CampaignParams, start: dt.date, end: dt.date, date_col: str = "arrival_date") -> DataFrame:
    """Tag each row with every run day in ``[start, end]`` on which its
    arrival is in the window (at most ``max_days - min_days + 1`` days)."""
    lo = F.greatest(F.date_add(F.col(date_col), p.min_days), F.lit(start))
    hi = F.least(F.date_add(F.col(date_col), p.max_days), F.lit(end))
    return df.where(lo <= hi).withColumn("as_of", F.explode(F.sequence(lo, hi)))


def weighted_backfill(
    residents: DataFrame, history: DataFrame, municipalities: DataFrame, p: CampaignParams, start: dt.date, end: dt.date, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """(as_of, person_id, given_name, arrival_date, n) for every run day in ``[start, end]``."""
    earliest = start - dt.timedelta(days=p.max_days)
    latest = end - dt.timedelta(days=p.min_days)
    rows = weighted_receivers_between(residents, history, municipalities, p, earliest, latest, hot_rows)
    return due_days(rows, p, start, end).select("as_of", "person_id", "given_name", "arrival_date", "n")


def backfill_receivers(
    residents: DataFrame, history: DataFrame, municipalities: DataFrame, p: CampaignParams, start: dt.date, end: dt.date, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """(as_of, person_id, given_name, arrival_date) for every run day in ``[start, end]``."""
    return expand_weighted(weighted_backfill(residents, history, municipalities, p, start, end, hot_rows))


def exclusion_reasons(
    residents: DataFrame, history: DataFrame, municipalities: DataFrame, p: CampaignParams, start: dt.date, end: dt.date, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Candidate rows in the target city (person rules not yet applied) for
    each run day of ``[start, end]`` with the first rule they fail, or
    ``receiver``: (as_of, person_id, arrival_date, reason, n), where ``n``
    counts the candidate rows (snapshot rows times open rows) it stands for.

    Snapshot rows are counted per (person, first failed person rule) and
    open rows per (person, arrival), so the pairing joins distinct keys."""
    earliest = start - dt.timedelta(days=p.max_days)
    latest = end - dt.timedelta(days=p.min_days)
    open_rows = _open_rows(history, p, earliest, latest)
    person_reason = F.lit(None).cast("string")
    for name, failed in reversed(eligibility_failures(p)):
        person_reason = F.when(failed, F.lit(name)).otherwise(person_reason)
    people = residents.groupBy("person_id", person_reason.alias("_person_reason")).agg(F.count(F.lit(1)).alias("_rows"))
    persons = people.select("person_id").distinct().join(open_rows.select("person_id").distinct(), "person_id")
    # Per (person, arrival): do rows dated on the arrival exist, does one
    # come from abroad, and one from abroad and from a fixed street?
    crowded = crowded_keys(history, "person_id", hot_rows)
    prev = ordered_scan(candidate_history(history, persons, crowded), "person_id", PERSON_ORDER, ["muni_code", "street_code"], crowded=crowded)
    domestic = municipalities.where(F.col("is_domestic")).select(F.col("muni_code").alias("_dom")).distinct()
    prev = prev.join(domestic, F.col("prev_muni_code") == F.col("_dom"), "left")
    abroad = F.col("prev_muni_code").isNotNull() & F.col("_dom").isNull()
    fixed = F.col("prev_street_code").isNotNull() & ~F.col("prev_street_code").isin(*p.excluded_streets)
    dates = open_rows.select("person_id", F.col("arrival_date").alias("move_in_date"))
    tests = (
        prev.join(dates, ["person_id", "move_in_date"], "left_semi")
        .groupBy("person_id", F.col("move_in_date").alias("arrival_date"))
        .agg(F.bool_or(abroad).alias("abroad"), F.bool_or(abroad & fixed).alias("fixed"))
    )
    judged = people.join(open_rows, "person_id").join(tests, ["person_id", "arrival_date"], "left")
    reason = F.lit("receiver")
    for name, failed in reversed(
        [("no_arrival_move", F.col("abroad").isNull()), ("not_from_abroad", ~F.col("abroad")), ("no_fixed_address", ~F.col("fixed"))]
    ):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    judged = judged.withColumn("reason", F.coalesce(F.col("_person_reason"), reason)).withColumn("n", F.col("_rows") * F.col("_open"))
    return due_days(judged, p, start, end).select("as_of", "person_id", "arrival_date", "reason", "n")
