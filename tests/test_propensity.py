"""The registration score on persons it was never trained on."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortflow.operators.propensity import held_out, ranking_auc
from cohortflow.plans import ledger_reports


def test_held_out_ranking_quality(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scores = ledger_reports.registration_propensity(spark, tables)
    labels = ledger_reports.registration_labels(spark, tables)
    assert scores.count() == scores.select("person_id").distinct().count()
    assert scores.where((F.col("p_registered") < 0) | (F.col("p_registered") > 1) | F.col("p_registered").isNull()).count() == 0
    assert ranking_auc(scores, labels.where(held_out(F.col("person_id")))) >= 0.65


def test_ranking_auc_counts_ties_half(spark):
    scores = spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.5), ("d", 0.1)], "person_id string, p_registered double")
    labels = spark.createDataFrame([("a", True), ("b", True), ("c", False), ("d", False)], "person_id string, is_registered boolean")
    assert ranking_auc(scores, labels) == (2 + 1.5) / 4
