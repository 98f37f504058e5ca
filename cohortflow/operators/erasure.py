"""Erase people from every store, their pseudonymous letters included.

Who is to be erased, and under which references, is read from the given
tables, which stay as they are, and is never written anywhere. A stopped job
thus leaves nothing to clean up and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import hash_reference


def deceased(residents: DataFrame) -> DataFrame:
    """(person_id) of those whose snapshot rows all have a date of death."""
    return residents.groupBy("person_id").agg(F.bool_and(F.col("death_date").isNotNull()).alias("_dead")).where("_dead").select("person_id")


def without_people(stores: dict[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """What stays of ``residents``, ``move_history``, ``registrations``,
    ``ledger`` and ``send_receipts`` without ``people`` (person_id). A letter
    goes if its reference is theirs and nobody else's, a receipt if its
    element is on such letters only."""
    kept = {name: stores[name].join(people, "person_id", "left_anti").select(*stores[name].columns) for name in ("residents", "move_history", "registrations")}
    going = people.withColumn("_goes", F.lit(True))
    names = stores["residents"].select("person_id", "given_name").distinct().join(going, "person_id", "left")
    references = names.groupBy(hash_reference("person_id", "given_name").alias("reference")).agg(F.bool_and(F.col("_goes").isNotNull()).alias("_goes"))
    references = references.where("_goes and reference is not null")
    ledger = stores["ledger"]
    kept["ledger"] = ledger.join(references, "reference", "left_anti").select(*ledger.columns)
    letters = ledger.select("element_id", "reference").distinct().join(references, "reference", "left")
    elements = letters.groupBy("element_id").agg(F.bool_and(F.col("_goes").isNotNull()).alias("_goes")).where("_goes")
    kept["send_receipts"] = stores["send_receipts"].join(elements, "element_id", "left_anti").select(*stores["send_receipts"].columns)
    return kept
