"""Row rules for ingesting raw tables: accept, or quarantine with a reason.

Each rule set is an ordered list of (reason, passes) pairs; a row's reason is
the first rule it fails. The split is one pass over the input that tags
every row; writers then filter the tagged rows into the clean and the
quarantine table, so accepted plus quarantined always equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ten ASCII digits, nothing else.
PERSON_ID_PATTERN = r"^[0-9]{10}\z"
#: Four ASCII digits, nothing else.
CODE_PATTERN = r"^[0-9]{4}\z"


def _matches(c: str, pattern: str) -> Column:
    return F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def residents_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_person_id", _matches("person_id", PERSON_ID_PATTERN)),
        ("bad_is_missing", F.col("is_missing").isNull() | F.col("is_missing").isin(0, 1)),
        ("bad_age", F.col("age").isNull() | F.col("age").between(0, 130)),
    ]


def move_history_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_person_id", _matches("person_id", PERSON_ID_PATTERN)),
        ("interval_reversed", F.coalesce(F.col("move_out_date") >= F.col("move_in_date"), F.lit(False))),
        ("bad_muni_code", F.col("muni_code").isNull() | _matches("muni_code", CODE_PATTERN)),
        ("bad_street_code", F.col("street_code").isNull() | _matches("street_code", CODE_PATTERN)),
    ]


def tag_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reason") -> DataFrame:
    """``df`` with ``reason_col``: the first failed rule, NULL when accepted."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(list(rules)):
        reason = F.when(~passes, F.lit(name)).otherwise(reason)
    return df.withColumn(reason_col, reason)
