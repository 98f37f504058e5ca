"""A person who holds most of the rows: their rows are never gathered in one
task, and the results are those of plain joins."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.sizing import crowded_keys, join_spread

CROWDED = "0000000000"


@pytest.fixture
def shuffle_joins(spark):
    """No table is small enough here for Spark to broadcast it by itself."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _moves(spark):
    """Half of the rows belong to one person; some have no person."""
    i = F.col("id")
    person = F.when(i % 2 == 0, CROWDED).when(i % 11 == 0, None).otherwise(F.lpad((i % 97 + 1).cast("string"), 10, "0"))
    return spark.range(0, 4000, numPartitions=4).select(person.alias("person_id"), i.alias("move"))


def test_history_of_a_crowded_person_stays_spread(spark, shuffle_joins):
    from cohortflow.operators.cohort import candidate_history

    moves = _moves(spark)
    persons = spark.createDataFrame([(CROWDED,), ("0000000002",)], "person_id string")
    found = candidate_history(moves, persons, crowded_keys(moves, "person_id", 500))
    tasks = found.where(F.col("person_id") == CROWDED).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sorted(row["count"] for row in tasks) == [500] * 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_spread_equals_a_plain_join(spark, how):
    moves = _moves(spark)
    crowded = crowded_keys(moves, "person_id", 500)
    assert crowded == [CROWDED]
    rows = [(CROWDED, 1), (CROWDED, 2), ("0000000002", 3), (None, 4), ("9999999999", 5)]
    for some in (rows, rows[2:]):
        small = spark.createDataFrame(some, "person_id string, n int")
        plain, spread = moves.join(small, "person_id", how), join_spread(moves, small, "person_id", how, crowded)
        assert spread.columns == plain.columns
        assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_prepared_history_is_the_same_with_crowded_people(spark, data_root, tmp_path):
    from cohortflow.plans.campaign import prepare_tables

    split, plain = (prepare_tables(spark, f"{data_root}/sf0.001", f"{tmp_path}/{n}", hot_rows=n)[1] for n in (6, 10**9))
    assert split.where("last_arrival_date is not null").count() > 0
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


def test_moves_by_news_are_the_same_with_crowded_people(spark, data_root):
    from cohortflow.operators.known import moves_by_news, moves_known_on
    from cohortflow.params import CampaignParams
    from cohortflow.sources.tables import scan_move_history

    history = scan_move_history(spark, f"{data_root}/sf0.001")
    split, plain = (moves_by_news(history, CampaignParams(), dt.date(2024, 3, 1), dt.date(2024, 4, 30), n) for n in (6, 10**9))
    assert plain.count() > 0
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    asked = history.select("person_id", F.lit(dt.date(2024, 3, 31)).alias("as_of"))
    split, plain = (moves_known_on(history, asked, n) for n in (6, 10**9))
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


def test_merged_history_is_the_same_with_crowded_people(spark, data_root, tmp_path):
    from cohortflow.operators import maintenance
    from cohortflow.sources.tables import scan_move_history

    history = scan_move_history(spark, f"{data_root}/sf0.001")
    late = F.col("recorded_at") >= F.lit(dt.datetime(2020, 1, 1))
    later = F.col("recorded_at") >= F.lit(dt.datetime(2024, 1, 1))
    tables = []
    for hot_rows in (6, 10**9):
        table = f"{tmp_path}/{hot_rows}"
        maintenance.write_history(history.where(~late), table)
        for changes in (history.where(late & ~later), history.where(later)):
            maintenance.merge_history(spark, changes, table, hot_rows)
        tables.append(Counter(map(tuple, maintenance.read_history(spark, table, hot_rows).collect())))
    assert tables[0] and tables[0] == tables[1]
