"""Distributed numbering and trailer removal when one group holds most rows."""

from pyspark.sql import functions as F

from dossier.operators.position import drop_trailer, number_by_position, number_rows


def _skewed(spark, n=60_000):
    # Group "hot" holds 90% of the rows; the rest spread over 50 small groups.
    return spark.range(n).select(
        F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string")))
        .alias("grp"),
        ((F.col("id") * 7919) % n).alias("pos")).repartition(9)


def test_numbering_of_a_hot_group_is_exact_and_spread(spark):
    df = _skewed(spark)
    numbered = number_rows(df, ["pos"], by=["grp"], name="position")
    got = numbered.withColumn("_task", F.spark_partition_id()).cache()
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r["grp"], []).append(r["pos"])
    want = sorted((g, p, i + 1) for g, ps in by_group.items() for i, p in enumerate(sorted(ps)))
    assert sorted(tuple(r) for r in got.select("grp", "pos", "position").collect()) == want
    # The hot group's rows come from several range slices, not one task
    # (partition merging is off here, as the test data is small).
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slices = (number_rows(df, ["pos"], by=["grp"], name="position")
                  .filter(F.col("grp") == "hot").select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert slices > 1
    got.unpersist()


def test_trailer_drop_with_a_hot_file(spark):
    df = _skewed(spark).withColumnRenamed("grp", "source_file").withColumnRenamed("pos", "row_no")
    kept = drop_trailer(df, 3)
    by_file = {}
    for r in df.collect():
        by_file.setdefault(r["source_file"], []).append(r["row_no"])
    want = sorted((f, p) for f, ps in by_file.items() for p in sorted(ps)[:-3])
    assert sorted((r["source_file"], r["row_no"]) for r in kept.collect()) == want


def test_trailer_drop_leaves_rows_where_they_are_read(spark):
    rows = spark.createDataFrame([("a", i, f"text {i}") for i in range(9)], "source_file string, row_no long, note string")
    kept = drop_trailer(rows, 3)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.row_no for r in kept.collect()) == list(range(6))


def test_trailers_of_rows_filtered_before(spark):
    """The last rows belong to the whole file, also where they hold another year than the kept rows."""
    whole = spark.createDataFrame([("a", n, "2024" if n in (1, 2, 5) else "2025") for n in range(1, 7)],
                                  "source_file string, row_no long, year string")
    kept = drop_trailer(whole.filter("year = '2024'"), 3, whole=whole)
    assert sorted(r["row_no"] for r in kept.collect()) == [1, 2]


def test_rows_with_equal_keys_are_spread_and_numbered_once(spark):
    df = spark.range(20_000).select(F.lit("one").alias("a"), (F.col("id") % 3).alias("b"), "id").repartition(5)
    df = df.withColumn("b", F.when(F.col("b") > 0, F.col("b")))
    found = number_rows(df, ["a", "-b"]).select("position", "b").orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 20_001))
    assert [r.b for r in found] == sorted((r.b for r in found), key=lambda b: (b is None, -(b or 0)))


def test_positions_of_a_hot_file(spark):
    df = _skewed(spark, 180_000).filter("pos % 7 > 0")
    found = number_by_position(df, "grp", "pos").toPandas().sort_values(["grp", "pos"])
    assert (found.groupby("grp").cumcount() + 1 == found.position).all() and len(found) == df.count()
