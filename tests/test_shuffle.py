"""Tests for the permutation used to build each epoch's batches."""

import pytest

from panelcast.kernels.shuffle import SWAP_PASSES
from panelcast.operators.sampling import permute


@pytest.mark.parametrize("size", [1, 7, 1_000, 2**40 + 3])
def test_permute_matches_spark_sql_xxhash64_reference(spark, size):
    partner = f"(shiftrightunsigned(xxhash64(pass, key), 2) + {size} - at) % {size}"
    swap = f"(at, pass) -> if(xxhash64(pass, key, greatest(at, {partner})) < 0, {partner}, at)"
    df = spark.range(500).selectExpr(
        f"id % {size} AS place",
        "xxhash64(id % 9) AS key",
        f"aggregate(sequence(0, {SWAP_PASSES - 1}), place, {swap}) AS expected",
    )
    permuted = permute(df, "place", str(size), "key").collect()
    assert [row.place for row in permuted] == [row.expected for row in permuted]


def test_permute_plan_has_no_interpreted_lambda_functions(spark, capsys):
    permute(spark.range(9), "id", "9", "1").explain()
    assert "lambdafunction" not in capsys.readouterr().out
