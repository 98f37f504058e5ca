"""Move a ledger to references that are keyed with a secret and ignore names.

The old reference hashes id and name, so it changes with the name and can be
guessed by whoever knows the ids. A ledger row is brought back to its person
by hashing every form in which their names may have been written.
"""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.scalars import hash_reference, keyed_reference


def name_forms(name: str) -> list[str]:
    """The ways one stored name may have been written: as it is, and without
    outer spaces in either Unicode normal form, in capitals or not, with or
    without a space at its end."""
    plain = [unicodedata.normalize(form, name.strip(" ")) for form in ("NFC", "NFD")]
    cased = [*plain, *(n.upper() for n in plain)]
    return sorted({name, *(n + end for n, end in itertools.product(cased, ("", " ")))})


@F.pandas_udf(T.ArrayType(T.StringType()))
def _forms(names: pd.Series) -> pd.Series:
    return names.map(name_forms)


def old_references(residents: DataFrame) -> DataFrame:
    """(reference, person_id) of every reference that is exactly one person's."""
    names = residents.where("given_name is not null").select("given_name").distinct().select("given_name", F.explode(_forms("given_name")).alias("form"))
    people = residents.select("person_id", "given_name").distinct().join(names, "given_name")
    owners = people.groupBy(hash_reference("person_id", "form").alias("reference")).agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("_other"))
    return owners.where("person_id = _other").select("reference", "person_id")


def rekey(ledger: DataFrame, residents: DataFrame, secret: str) -> DataFrame:
    """``ledger`` with the keyed reference of each row's person, and
    ``rekeyed``: whether there is exactly one. Other rows stay as they are."""
    rows = ledger.join(old_references(residents).withColumn("_new", keyed_reference("person_id", secret)).drop("person_id"), "reference", "left")
    new = F.coalesce("_new", "reference").alias("reference")
    return rows.select(*[new if c == "reference" else F.col(c) for c in ledger.columns], F.col("_new").isNotNull().alias("rekeyed"))
