"""Gapless numbers against Python's own sorting."""

import random

import pytest
from pyspark.sql import functions as F

from tickstream.operators.numbering import number_rows


@pytest.mark.parametrize("within", [[], ["kind"]])
def test_numbers_follow_the_order_without_gaps(spark, within):
    rng = random.Random(5)
    data = [(rng.choice([None, "a", "a", "a", "b"]), rng.choice([None, *range(500)]), i) for i in range(3000)]
    rows = spark.createDataFrame(data, "kind string, at int, id int").repartition(7)
    found = number_rows(rows, ["at", "id"], within, "no").collect()
    expected = {}
    groups = {kind if within else 0 for kind, _, _ in data}
    for group in groups:
        own = [r for r in data if not within or r[0] == group]
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected |= {r[2]: i for i, r in enumerate(own)}
    assert {r.id: r.no for r in found} == expected


def test_an_existing_column_of_that_name_is_replaced(spark):
    rows = spark.range(5).withColumn("row_number", F.lit("old"))
    assert sorted((r.id, r.row_number) for r in number_rows(rows, ["id"]).collect()) == [(i, i) for i in range(5)]
    assert number_rows(rows.limit(0), ["id"]).count() == 0
