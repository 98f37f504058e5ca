"""Registration propensity: a logistic regression over snapshot features.

Labels are the latest known registration answers; features come only from
the current person snapshot. Persons whose id ends in a held-out digit are
never trained on, so the score can be checked on them. Training is Spark
ML's distributed L-BFGS over the labelled persons; scoring is a plain
projection over every person.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def propensity_features(persons: DataFrame) -> DataFrame:
    """Model inputs per person: age band, origin, missing and death flags."""
    return persons.select(
        "person_id",
        F.coalesce(F.least(F.floor(F.col("age") / 5), F.lit(24)).cast("string"), F.lit("unknown")).alias("age_band"),
        F.coalesce(F.col("origin_code"), F.lit("unknown")).alias("origin"),
        F.coalesce(F.col("is_missing").cast("string"), F.lit("unknown")).alias("missing"),
        F.col("death_date").isNotNull().cast("double").alias("dead"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_value"),
        F.col("age").isNull().cast("double").alias("age_unknown"),
    )


def held_out(person_id, digit: str = "0"):
    """Persons kept out of training (id ends in ``digit``)."""
    return F.substring(person_id, -1, 1) == digit


def fit_and_score(persons: DataFrame, labels: DataFrame, digit: str = "0", reg: float = 0.01, seed: int = 7) -> DataFrame:
    """Train on labelled, not held-out persons and score every person.

    ``labels`` has person_id and is_registered (non-NULL). Returns
    (person_id, p_registered)."""
    feats = propensity_features(persons)
    cats = ["age_band", "origin", "missing"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["dead", "age_value", "age_unknown"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100))
    train = (
        feats.join(labels.select("person_id", F.col("is_registered").cast("double").alias("label")), "person_id")
        .where(~held_out(F.col("person_id"), digit))
    )
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats)
    return scored.select("person_id", vector_to_array("probability")[1].alias("p_registered"))


def ranking_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Probability that a random positive outscores a random negative (ties
    count half), computed from rank sums without pairing rows.

    The running sum runs over distinct score values, whose number is bounded
    by the model's feature space (categories times ages), not by the rows."""
    df = scores.join(labels.select("person_id", F.col("is_registered").alias("y")), "person_id")
    per_score = df.groupBy("p_registered").agg(F.count_if(F.col("y")).alias("pos"), F.count_if(~F.col("y")).alias("neg"))
    w = Window.orderBy("p_registered").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    row = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"), F.sum("pos").alias("p"), F.sum("neg").alias("n")
    ).first()
    return float(row["wins"]) / (row["p"] * row["n"]) if row["p"] and row["n"] else float("nan")
