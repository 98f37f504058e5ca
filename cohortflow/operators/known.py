"""Who was due a letter as the registry knew it on a past day.

A move counts from the day it had both happened and been recorded; in
hindsight, from the day it happened. Between two such days nothing changes for
a person, so a period is judged once for each day that brought them news, not
once a day. Stored interval ends and arrival dates are not used: both say what
is known today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_date
from cohortflow.operators.cohort import eligible_residents
from cohortflow.operators.history import domestic_codes
from cohortflow.operators.maintenance import MOVE_KEY
from cohortflow.operators.ordered import ordered_scan
from cohortflow.operators.sizing import HOT_ROWS, crowded_keys, join_spread
from cohortflow.params import CampaignParams

#: A judgement of one person: as known ``then`` or ``now``, for the days
#: ``as_of`` to ``last_day``.
JUDGED = ["person_id", "view", "as_of", "last_day"]


def _since(history: DataFrame) -> DataFrame:
    """Each move once, with the day from which it was known."""
    moves = history.groupBy(*MOVE_KEY).agg(F.min("recorded_at").alias("_recorded"))
    return moves.select(*MOVE_KEY, F.greatest("move_in_date", utc_date("_recorded")).alias("since"))


def moves_by_news(history: DataFrame, p: CampaignParams, start: dt.date, end: dt.date, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(``JUDGED``, move): for everyone who can be due in ``[start, end]``, the
    moves that counted after each day that brought news of them."""
    earliest, latest = start - dt.timedelta(days=p.max_days), end - dt.timedelta(days=p.min_days)
    arrived = history.where((F.col("muni_code") == p.target_muni) & F.col("move_in_date").between(F.lit(earliest), F.lit(latest)))
    crowded = crowded_keys(history, "person_id", hot_rows)
    moves = _since(join_spread(history, arrived.select("person_id").distinct(), "person_id", "left_semi", crowded))
    views = moves.withColumn("view", F.lit("then")).unionByName(moves.withColumn("view", F.lit("now")).withColumn("since", F.col("move_in_date")))
    views = views.where(F.col("since") <= F.lit(end)).withColumn("since", F.greatest("since", F.lit(start)))
    news = views.groupBy("person_id", "view").agg(F.sort_array(F.collect_set("since")).alias("_news"))  # at most the days of the period
    each = join_spread(views, news, ["person_id", "view"], "inner", crowded).select("*", F.posexplode("_news").alias("_nth", "as_of")).where(F.col("as_of") >= F.col("since"))
    last_day = F.coalesce(F.date_sub(F.get("_news", F.col("_nth") + 1), 1), F.lit(end))
    return each.withColumn("last_day", last_day).select(*JUDGED, *MOVE_KEY[1:])


def moves_known_on(history: DataFrame, asked: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(``JUDGED``, move): the moves known then of each asked (person_id, as_of)."""
    crowded = crowded_keys(history, "person_id", hot_rows)
    moves = _since(join_spread(history, asked.select("person_id").distinct(), "person_id", "left_semi", crowded))
    known = join_spread(moves, asked.select("person_id", "as_of").distinct(), "person_id", "inner", crowded).where(F.col("since") <= F.col("as_of"))
    return known.select("person_id", F.lit("then").alias("view"), "as_of", F.col("as_of").alias("last_day"), *MOVE_KEY[1:])


def arrivals_judged(moves: DataFrame, municipalities: DataFrame, p: CampaignParams, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(``JUDGED``, arrival_date) of those whose last move led to the target
    city, or within it, and whose latest arrival there was from abroad and
    from a fixed street."""
    prev = ordered_scan(moves, JUDGED, MOVE_KEY[1:], ["muni_code", "street_code"], hot_rows=hot_rows)
    prev = prev.join(domestic_codes(municipalities), F.col("prev_muni_code") == F.col("_domestic_code"), "left")
    came = F.col("prev_muni_code").isNotNull() & F.col("_domestic_code").isNull() & ~F.col("prev_street_code").isin(*p.excluded_streets)
    entry = (F.col("muni_code") == p.target_muni) & (F.col("prev_muni_code").isNull() | (F.col("prev_muni_code") != p.target_muni))
    by_day = prev.groupBy(*JUDGED, "move_in_date").agg(
        F.bool_or(entry).alias("_entry"), F.bool_or(came).alias("_abroad"), F.max(F.struct("muni_code", "street_code")).alias("_home")
    )
    found = by_day.groupBy(*JUDGED).agg(
        F.max(F.struct("move_in_date", "_home")).alias("_last"), F.max(F.when(F.col("_entry"), F.struct("move_in_date", "_abroad"))).alias("_arrival")
    )
    found = found.where((F.col("_last._home.muni_code") == p.target_muni) & F.col("_arrival._abroad"))
    return found.select(*JUDGED, F.col("_arrival.move_in_date").alias("arrival_date"))


def due_days_judged(arrivals: DataFrame, people: DataFrame, p: CampaignParams) -> DataFrame:
    """(as_of, person_id, view, arrival_date) for every day on which the
    arrival was due and the person (one row each in ``people``) could get a
    letter. A death after that day does not count."""
    first = F.greatest(F.date_add("arrival_date", p.min_days), F.col("as_of"))
    last = F.least(F.date_add("arrival_date", p.max_days), F.col("last_day"))
    due = arrivals.where(first <= last).select("person_id", "view", "arrival_date", F.explode(F.sequence(first, last)).alias("as_of"))
    people = people.withColumnRenamed("death_date", "_died").withColumn("death_date", F.lit(None).cast("date"))
    alive = F.col("_died").isNull() | (F.col("_died") > F.col("as_of"))
    return due.join(eligible_residents(people, p).select("person_id", "_died"), "person_id").where(alive).select("as_of", "person_id", "view", "arrival_date")


def review_letters(letters: DataFrame, due: DataFrame) -> DataFrame:
    """``letters`` (element_id, reference, sent_at, found_on, person_id) with
    ``finding``, first match wins: ``no_person``, ``repeat`` (not the person's
    first letter, under whatever name), ``not_due`` on the day, ``due``."""
    order = F.struct("sent_at", "element_id", "reference")
    first = letters.where("person_id is not null").groupBy("person_id").agg(F.min(order).alias("_first"))
    was_due = due.select("person_id", F.col("as_of").alias("found_on"), F.lit(True).alias("_due")).distinct()
    rows = letters.join(first, "person_id", "left").join(was_due, ["person_id", "found_on"], "left")
    finding = (
        F.when(F.col("person_id").isNull(), "no_person").when(order != F.col("_first"), "repeat").when(F.col("_due").isNull(), "not_due").otherwise("due")
    )
    return rows.select("element_id", "reference", "found_on", "person_id", finding.alias("finding"))
