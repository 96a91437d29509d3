import pytest
from pyspark.sql import functions as F

from tidegraph.llm.joins import join_written, stored_bytes
from tidegraph.session import discard, materialize


@pytest.fixture()
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_tables_of_few_rows_and_bytes_are_broadcast(spark, capsys, no_automatic_broadcast):
    large = spark.range(100).withColumnRenamed("id", "key")
    written = materialize(spark.range(0, 200, 2).select(F.col("id").alias("key"), F.sequence(F.lit(0), F.lit(999)).alias("long")))
    assert stored_bytes(written) > 1_000
    for limits, broadcast in (({}, True), ({"most_rows": 99}, False), ({"most_bytes": 1_000}, False)):
        joined = join_written(large, written, "key", **limits)
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
        assert joined.count() == 50
    discard(written)
