"""The campaign's row rules as separate DataFrame operators.

``delivery.classify`` applies all of them at once to label every row; these
are the same rules one at a time, for callers that filter rather than label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import hash_reference
from cohortflow.operators.ledger import sent_references
from cohortflow.operators.registrations import answers_on
from cohortflow.params import NO_FIXED_ADDRESS_STREETS


def exclude_streets(moves: DataFrame, streets=NO_FIXED_ADDRESS_STREETS, col: str = "prev_street_code") -> DataFrame:
    """Rows whose ``col`` is not NULL and not a no-fixed-address code."""
    return moves.where(F.col(col).isNotNull() & ~F.col(col).isin(*streets))


def project_receivers(df: DataFrame) -> DataFrame:
    """(person_id, given_name, arrival_date); repeats kept."""
    return df.select("person_id", "given_name", "arrival_date")


def with_reference(receivers: DataFrame) -> DataFrame:
    """Receivers with their pseudonymous ``reference`` (NULL without a name)."""
    return receivers.withColumn("reference", hash_reference("person_id", "given_name"))


def suppress_sent(receivers: DataFrame, ledger: DataFrame, queue_name: str = "welcome") -> DataFrame:
    """Receivers (with ``reference``) that no DONE row of the queue carries.
    Other statuses never block; a NULL reference is kept (test it first)."""
    return receivers.join(sent_references(ledger, queue_name), "reference", "left_anti")


def keep_registered(receivers: DataFrame, registrations: DataFrame, as_of: dt.date, service: str = "digitalpost") -> DataFrame:
    """Receivers whose answer in force on ``as_of`` says registered."""
    days = receivers.select("person_id").distinct().withColumn("as_of", F.lit(as_of))
    answers = answers_on(days, registrations, service, as_of, as_of).where(F.col("is_registered")).select("person_id")
    return receivers.join(answers, "person_id", "left_semi")


def first_per_reference(receivers: DataFrame) -> DataFrame:
    """One row per reference: the one with the latest arrival date.

    Written as an aggregate (``max`` of a struct) rather than a ranking
    window, so a reference with many repeated rows combines map-side."""
    cols = [c for c in receivers.columns if c not in ("reference", "arrival_date")]
    best = receivers.groupBy("reference").agg(F.max(F.struct("arrival_date", *cols)).alias("_b"))
    return best.select("reference", *[F.col(f"_b.{c}").alias(c) for c in ["arrival_date", *cols]])


def cohort_count(receivers: DataFrame) -> int:
    """Number of receiver rows before any rule is applied."""
    return receivers.count()
