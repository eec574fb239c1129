"""Join sides are broadcast only within both bounds, and the join is the same beyond them."""

import pytest
from pyspark.sql import functions as F

from spotline.operators.sizing import release_sides, sized_broadcast


@pytest.mark.parametrize("bounds, hinted", [({}, True), ({"max_rows": 9}, False), ({"max_bytes": 10_000}, False)])
def test_wide_or_long_sides_are_not_broadcast(spark, capsys, bounds, hinted):
    side = spark.range(10).select("id", F.repeat(F.lit("x"), 2000).alias("text"), F.array("id").alias("list"))
    kept = sized_broadcast(side, **bounds)
    kept.explain("extended")
    assert ("broadcast" in capsys.readouterr().out.split("==")[2]) == hinted
    assert spark.range(100).join(kept, "id").count() == 10
    release_sides()


def test_empty_side(spark):
    assert spark.range(3).join(sized_broadcast(spark.range(0)), "id", "left_anti").count() == 3
    release_sides()
