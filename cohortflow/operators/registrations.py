"""Answers of the mail-channel lookup service.

A person is asked many times; the answer that counts is the one at the
latest lookup time, and only when every row at that time agrees on a
non-NULL value. Everything is aggregated per (person, time) first, which
combines repeats map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from cohortflow.functions.scalars import utc_date


def _answers_per_check(registrations: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, checked_at) with the agreed answer or NULL."""
    agreed = F.when(F.col("_n") == F.col("_nn"), F.when(F.col("_all"), F.lit(True)).when(~F.col("_any"), F.lit(False)))
    return (
        registrations.groupBy(*keys, "checked_at")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count("is_registered").alias("_nn"),
            F.bool_and("is_registered").alias("_all"),
            F.bool_or("is_registered").alias("_any"),
        )
        .select(*keys, "checked_at", agreed.alias("is_registered"))
    )


def registration_status(registrations: DataFrame) -> DataFrame:
    """Latest answer per (person_id, service), service compared exactly."""
    per_check = _answers_per_check(registrations, ["person_id", "service"])
    latest = per_check.groupBy("person_id", "service").agg(F.max_by(F.struct("checked_at", "is_registered"), "checked_at").alias("_a"))
    return latest.select("person_id", "service", F.col("_a.is_registered").alias("is_registered"), F.col("_a.checked_at").alias("checked_at"))


def answer_timeline(registrations: DataFrame, service: str) -> DataFrame:
    """Per person, the answer in force from each lookup day on:
    (person_id, from_day, until_day, is_registered). A lookup at any time of
    a day counts for the whole day; ``until_day`` is exclusive (NULL = open).

    Each person has at most one row per calendar day, which bounds every
    window group here."""
    per_check = _answers_per_check(registrations.where(F.col("service") == service), ["person_id"])
    per_day = per_check.groupBy("person_id", utc_date("checked_at").alias("from_day")).agg(
        F.max_by("is_registered", "checked_at").alias("is_registered")
    )
    w = Window.partitionBy("person_id").orderBy("from_day")
    return per_day.withColumn("until_day", F.lead("from_day").over(w))


def answers_on(people_days: DataFrame, registrations: DataFrame, service: str, start: dt.date, end: dt.date, day_col: str = "as_of") -> DataFrame:
    """Attach ``is_registered`` (NULL = unknown) to (person_id, day) rows with
    days in ``[start, end]``: the answer of the person's latest lookup not
    after the end of that day.

    The per-person timeline intervals are disjoint, so clipping them to the
    period and expanding them into days yields at most one row per person
    and day; the match is then a plain equi-join, never a range join."""
    people = people_days.select("person_id").distinct()
    timeline = answer_timeline(registrations, service).join(people, "person_id", "left_semi")
    lo = F.greatest(F.col("from_day"), F.lit(start))
    hi = F.least(F.coalesce(F.date_sub(F.col("until_day"), 1), F.lit(end)), F.lit(end))
    per_day = timeline.where(lo <= hi).select("person_id", F.explode(F.sequence(lo, hi)).alias(day_col), "is_registered")
    return people_days.join(per_day, ["person_id", day_col], "left")


def newly_registered(registrations: DataFrame, service: str = "digitalpost") -> DataFrame:
    """People now registered after an earlier 'not registered' answer, with
    the first 'registered' lookup after the latest 'not registered' one."""
    rows = registrations.where(F.col("service") == service)
    status = registration_status(rows).where(F.col("is_registered"))
    last_false = rows.where(~F.col("is_registered")).groupBy("person_id").agg(F.max("checked_at").alias("_last_false"))
    trues = rows.where(F.col("is_registered")).select("person_id", "checked_at")
    since = (
        trues.join(last_false, "person_id")
        .where(F.col("checked_at") > F.col("_last_false"))
        .groupBy("person_id")
        .agg(F.min("checked_at").alias("registered_since"))
    )
    return status.join(last_false, "person_id", "left_semi").join(since, "person_id").select("person_id", "registered_since")


def age_band(age) -> F.Column:
    return (
        F.when(age < 30, "18-29").when(age < 45, "30-44").when(age < 65, "45-64").otherwise("65+")
    )



def registration_coverage(persons: DataFrame, status: DataFrame) -> DataFrame:
    """Per age band of ``persons`` (person_id, age): how many are registered,
    not registered or unknown (no answer counts as unknown)."""
    answers = status.select("person_id", "is_registered")
    joined = persons.join(answers, "person_id", "left")
    return (
        joined.groupBy(age_band(F.col("age")).alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_if(F.col("is_registered")).alias("registered"),
            F.count_if(~F.col("is_registered")).alias("not_registered"),
            F.count_if(F.col("is_registered").isNull()).alias("unknown"),
        )
    )


def lookup_registrations(
    people: DataFrame,
    service: str,
    client_factory,
    checked_at: dt.datetime,
    people_per_task: int = 500,
) -> DataFrame:
    """Ask the mail-channel service once per distinct person whether they are
    registered; returns rows shaped like the registrations table.

    ``client_factory()`` builds one client per task; the client's
    ``is_registered(person_id, service)`` returns a boolean or raises. An
    error or timeout is stored as NULL (unknown) so the next run asks
    again. The calls are spread over as many tasks as ``people_per_task``
    gives for the number of people, which is counted first, so ``people``
    should be a stored table."""
    ids = people.select("person_id").distinct()
    ids = ids.repartition(max(1, math.ceil(ids.count() / people_per_task)), "person_id")

    def ask(batches):
        import pandas as pd

        client = client_factory()
        for pdf in batches:
            answers = []
            for pid in pdf["person_id"]:
                try:
                    answers.append(bool(client.is_registered(pid, service)))
                except Exception:
                    answers.append(None)
            yield pd.DataFrame(
                {
                    "person_id": pdf["person_id"],
                    "service": service,
                    "is_registered": pd.Series(answers, dtype="object"),
                    "checked_at": pd.Timestamp(checked_at if checked_at.tzinfo else checked_at.replace(tzinfo=dt.timezone.utc)),
                }
            )

    return ids.mapInPandas(ask, "person_id string, service string, is_registered boolean, checked_at timestamp")
