"""The table store: whole steps, parts that replace themselves, and months that are skipped."""

import pytest
from pyspark.sql import functions as F
from shelfcast.sources.store import TableStore


def test_a_job_that_stops_halfway_changes_nothing(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    assert store.current() is None and not store.holds("orders")
    store.save({"orders": spark.range(3), "stock": spark.range(3)})
    before = store.current()
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.save({"orders": spark.range(9), "stock": broken})
    assert store.current().number == before.number and store.read("orders").count() == 3
    store.save({"orders": spark.range(9)})
    assert (store.read("orders").count(), store.read("stock").count()) == (9, 3)
    assert before.read("orders").count() == 3  # readers of the old version are not disturbed
    with pytest.raises(KeyError):
        store.read("sales")


def test_parts_replace_themselves_and_keep_the_others(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    rows = lambda *pairs: spark.createDataFrame(pairs, "n int, run string")
    store.save({"runs": rows()}, by={"runs": "run"})
    assert store.read("runs").count() == 0
    store.save({"runs": rows((1, "a"), (2, "b"))}, by={"runs": "run"})
    store.save({"runs": rows((3, "b"), (4, "c"))}, by={"runs": "run"})
    assert sorted(store.read("runs").collect()) == [(1, "a"), (3, "b"), (4, "c")]
    merged = store.with_stored("runs", rows((3, "b"), (5, "b")), ["n"], "run")
    assert sorted(merged.collect()) == [(3, "b"), (5, "b")]
    store.save({"runs": rows((6, "d"))}, by={"runs": "run"}, afresh=True)
    assert store.read("runs").collect() == [(6, "d")]


def test_undivided_rows_stay_beside_new_parts(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    spark.range(2).write.parquet(f"{workdir}/old")
    store.adopt({"t": (f"{workdir}/old", spark.range(1).schema)})
    for _ in range(2):
        store.save({"t": spark.range(5, 7).withColumn("run", F.lit("x"))}, by={"t": "run"})
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 5, 6]


def test_a_branch_leaves_its_origin_alone(spark, workdir):
    first, second = (TableStore(spark, f"{workdir}/{name}") for name in "ab")
    rows = lambda *pairs: spark.createDataFrame(pairs, "n int, run string")
    first.save({"runs": rows((1, "a"), (2, "b"))}, by={"runs": "run"})
    second.branch(first.current())
    second.save({"runs": rows((3, "b"), (4, "c"))}, by={"runs": "run"})
    assert sorted(second.read("runs").collect()) == [(1, "a"), (3, "b"), (4, "c")]
    assert sorted(first.read("runs").collect()) == [(1, "a"), (2, "b")]
