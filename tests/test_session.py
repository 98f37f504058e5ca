"""What stored tables leave on disk."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from cohortflow.session import path_exists, stored, stored_meanwhile


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = stored(spark, spark.range(1000).repartition(4, "id"), "test")
    for _ in range(50):  # Spark removes them in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert rows.count() == 1000


def test_a_table_stored_meanwhile_is_gone_afterwards(spark):
    with pytest.raises(ZeroDivisionError), stored_meanwhile(spark, spark.range(10), "test") as rows:
        folder = rows.select(F.input_file_name()).first()[0].rsplit("/", 1)[0]
        assert rows.count() == 10 and path_exists(spark, folder)
        raise ZeroDivisionError
    assert not path_exists(spark, folder)
