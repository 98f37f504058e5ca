"""Everything held about each person, as one timeline.

The ledger knows people only by pseudonymous references. Hashing the snapshot
rows again says whose a reference is, which brings letters and their receipts
back to people. Every source is reduced to distinct facts before it is joined,
so repeats cost little and one person with very many rows is no group of its
own anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import hash_reference, utc_midnight_micros

FACT = ["person_id", "at", "kind", "item", "detail"]


def _facts(rows: DataFrame, kind: str, at: Column | str, item: str, detail: Column) -> DataFrame:
    at = F.col(at) if isinstance(at, str) else at
    return rows.select("person_id", at.alias("at"), F.lit(kind).alias("kind"), F.col(item).alias("item"), detail.cast("string").alias("detail")).distinct()


def case_files(residents: DataFrame, moves: DataFrame, registrations: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (person_id, at, kind, item, detail): names, moves, lookups,
    letters of any queue, and receipts for these letters. A reference shared
    by several people gives each of them its letters."""
    people = residents.select(hash_reference("person_id", "given_name").alias("reference"), "person_id").where("reference is not null").distinct()
    steps = ledger.select("reference", "element_id", "updated_at", "status").distinct()
    letters = steps.join(people, "reference")
    answers = receipts.select("element_id", "received_at", "outcome").distinct().join(letters.select("person_id", "element_id").distinct(), "element_id")
    known = F.coalesce(F.col("is_registered").cast("string"), F.lit("unknown"))
    parts = [
        _facts(residents, "name", "updated_at", "given_name", F.lit(None)),
        _facts(moves, "move", F.timestamp_micros(utc_midnight_micros("move_in_date")), "muni_code", F.col("street_code")),
        _facts(registrations, "lookup", "checked_at", "service", known),
        _facts(letters, "letter", "updated_at", "element_id", F.col("status")),
        _facts(answers, "receipt", "received_at", "element_id", F.col("outcome")),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_case_files(facts: DataFrame, path: str) -> None:
    """Write the facts sorted by person over all files, so that a filter on
    one person skips all files and row groups but those that hold them. The
    time is part of the order, which spreads a person with very many facts."""
    facts.repartitionByRange("person_id", "at").sortWithinPartitions("person_id", "at").write.mode("errorifexists").parquet(path)
