"""Test that skew-resistant joins and windows match standard results and keep partitions small."""

import random

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.comparison import assert_same_rows
from thermoload.operators import joins


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where half the rows share one hot key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 997 END AS key"
    return spark.range(0, 20_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(500).selectExpr("int(id) AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, lookup, how):
    salted_df = joins.salted_join(facts, lookup, ["key"], how, rows_per_task=700)
    assert_same_rows(salted_df, facts.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join(facts, lookup, setting, how):
    setting(joins.BROADCAST_LIMIT_SETTING, 400)
    assert_same_rows(
        joins.sparse_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(facts, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    salted_df = joins.salted_join(facts, lookup, ["key"], "left", rows_per_task=700)
    assert (
        max(rows.values(salted_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 5_000
    )


@pytest.mark.parametrize(("limit", "salted"), [(10**6, False), (10**4, True)])
def test_lookup_join_broadcasts_only_within_size_limit(
    facts, lookup, setting, capsys, limit, salted
):
    setting(joins.BROADCAST_LIMIT_SETTING, limit)
    joined_df = joins.lookup_join(facts, lookup, ["key"])
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == salted
    assert_same_rows(joined_df, facts.join(lookup, "key"))


def trailing(window):
    return {
        "previous": F.lag("value").over(window),
        "total": F.sum("value").over(window.rowsBetween(-3, -1)),
    }
