"""Operators over the person snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import hash_reference
from cohortflow.schemas import RESIDENTS

RESIDENT_COLUMNS = [f.name for f in RESIDENTS.fields]


def current_residents(residents: DataFrame) -> DataFrame:
    """One row per person: the row with the latest ``updated_at``; among rows
    tied on it, the first by given_name, age, origin_code, is_missing,
    death_date (ascending, NULLs last, strings in binary order).

    Written as one ``min`` of a struct per person: the sort key negates the
    time and puts a NULL flag before each tie-breaker, so the aggregate
    combines map-side and a person with many rows never gathers in one task.
    """
    ties = ["given_name", "age", "origin_code", "is_missing", "death_date"]
    key = [(-F.unix_micros("updated_at")).alias("_t")]
    for c in ties:
        key += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    pick = F.struct(*key, *[F.col(c).alias(c) for c in RESIDENT_COLUMNS])
    best = residents.groupBy("person_id").agg(F.min(pick).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in RESIDENT_COLUMNS])


def hash_references(residents: DataFrame) -> DataFrame:
    """The pseudonymous reference of every snapshot row with a name."""
    return residents.where(F.col("given_name").isNotNull()).select(
        "person_id", "given_name", hash_reference("person_id", "given_name").alias("reference")
    )


def eligible_adults(persons: DataFrame, min_age: int = 18, home_origin: str = "DK") -> DataFrame:
    """Persons not missing, alive, adult and of foreign origin (NULL fails)."""
    return persons.where(
        (F.col("is_missing") == 0) & F.col("death_date").isNull() & (F.col("age") >= min_age) & (F.col("origin_code") != home_origin)
    )


def reference_collisions(residents: DataFrame) -> DataFrame:
    """References that two or more distinct (person_id, given_name) pairs
    hash to. The reference hashes id and name with no separator, so an id
    that is not exactly ten digits can run into a name: one person's letter
    would then suppress another's."""
    refs = hash_references(residents).select("reference", "person_id", "given_name").distinct()
    return (
        refs.groupBy("reference")
        .agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("person_id").alias("persons"))
        .where(F.col("pairs") >= 2)
    )
