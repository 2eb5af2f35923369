"""Operators on small hand-built tables, including NULLs, repeats and skew."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.scalar import natural_log, positive_mod, round_half_even, safe_divide, threshold_flag
from quarry.operators.features import ZScoreScaler, pairwise_features, polynomial_features, standardize
from quarry.operators.quality import flag_levels, flag_missing, flag_range, level_counts, min_max, null_counts, schema_profile
from quarry.operators.ranking import exact_quantiles, hash_rank, ordinal_rank
from quarry.operators.relational import full_outer_fold, join_aggregates, positional_align
from quarry.session import scratch_path
from quarry.operators.sampling import assign_folds, random_split, sample_batches, stratified_split
from quarry.operators.summaries import crosstab, row_and_distinct_counts, value_counts
from quarry.operators.transform import categorical_levels, select_except, sentinel_to_null
from quarry.sources import catalog


def test_range_flags_truth_table(spark):
    df = spark.createDataFrame([(89.0,), (90.0,), (115.0,), (116.0,), (-200.0,)], "v double")
    out = sentinel_to_null(df)
    out = flag_range(out, "v", 90, 115)
    out = flag_range(out, "v", upper=115, output="le")
    out = flag_range(out, "v", lower=90, output="ge")
    out = flag_missing(out, "v", output="miss")
    got = sorted([tuple(r) for r in out.collect()], key=lambda r: (r[0] is None, r[0]))
    assert got == [
        (89.0, False, True, False, False),
        (90.0, True, True, True, False),
        (115.0, True, True, True, False),
        (116.0, False, False, True, False),
        (None, None, None, None, True),
    ]


def test_flag_errors(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(TypeError):
        flag_range(df, "s", 1, 2)
    num = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        flag_range(num, "x")
    with pytest.raises(ValueError):
        min_max(num, "nope")


def test_flag_levels_ignores_none_and_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), ("b ",)], "s string")
    got = {r["s"]: r["Is_in_s"] for r in flag_levels(df, "s", ["a", None, "b"]).collect()}
    assert got == {"a": True, "A": False, None: None, "b ": False}


def test_safe_divide_modes(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (3.0, 2.0)], "a double, b double")
    nulls = [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()]
    assert nulls == [None, None, None, 1.5]
    inf = [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"), zero="inf")).collect()]
    assert inf[0] == math.inf and math.isnan(inf[1]) and inf[2] == -math.inf and inf[3] == 1.5


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(-1, 2.5, 0.0, 6.0)], "i int, h double, z double, hour double")
    r = df.select(
        positive_mod(F.col("i"), 4), round_half_even(F.col("h")), natural_log(F.col("z")), threshold_flag(F.col("hour"), 6.5),
        threshold_flag(F.lit(None).cast("double"), 6.5),
    ).first()
    assert tuple(r) == (3, 2.0, None, 1, 0)


def test_scaling_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    assert sorted(r[0] for r in standardize(df, ["x"], ddof=1).collect()) == pytest.approx([-1, 0, 1])
    pop = sorted(r[0] for r in standardize(df, ["x"], ddof=0).collect())
    assert pop == pytest.approx([-1.224744871, 0, 1.224744871])


def test_scaler_uses_training_statistics_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    test = spark.createDataFrame([(100.0,), (None,)], "x double")
    out = [r[0] for r in ZScoreScaler(["x"], ddof=0).fit(train).transform(test).collect()]
    assert out[0] == pytest.approx(98.0) and out[1] is None


def test_feature_terms(spark):
    df = spark.createDataFrame([(2.0, 3.0, None)], "a double, b double, c double")
    r = pairwise_features(df, ["a", "b", "c"]).first()
    assert r["a_x_b"] == 6.0 and r["a_x_c"] is None
    p = polynomial_features(df, ["a", "b"])
    assert p.columns == ["a", "b", "a_sq", "a_x_b", "b_sq"] and tuple(p.first())[2:] == (4.0, 6.0, 9.0)


def test_select_except_moves_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, h int, c int")
    out = select_except(df, "h", F.col("h").cast("double"))
    assert out.columns == ["a", "c", "h"] and dict(out.dtypes)["h"] == "double"


def test_join_aggregates_counts_member_once(spark):
    members = spark.createDataFrame([("p1",), ("p1",)], "k string")
    facts = spark.createDataFrame([("p1", 10), ("p1", 20)], "k string, x int")
    inner = members.join(facts, "k").agg(F.sum("x")).first()[0]
    assert inner == 60
    semi = join_aggregates([(facts, ["x"])], ["k"], members).first()["x"]
    assert semi == 30


def test_full_outer_fold_matches_null_keys(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    b = spark.createDataFrame([("x", 3), (None, 4), ("y", 5)], "k string, b int")
    got = {r["k"]: (r["a"], r["b"]) for r in full_outer_fold([a, b], ["k"]).collect()}
    assert got == {"x": (1, 3), None: (2, 4), "y": (None, 5)}


def test_ordinal_rank_matches_row_number_under_skew(spark):
    # One hot group holds most rows; ranks must still be 1..n per group.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(5)
    for r in ordinal_rank(df, "k", ["g"]).collect():
        assert r["position"] == r["k"] + 1


def test_strings_with_a_long_common_start_rank_by_bytes(spark):
    levels = ["grass ", "grass", "fieldturf", "fieldgrass", "field", "\uffee", "\U0001f600", "", *(f"grass {i:04}" for i in range(3000))]
    ranked = ordinal_rank(spark.createDataFrame([(v,) for v in [None, *levels]], "level string"), "level").orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(levels) + 2))
    assert [r.level for r in ranked] == [None, *sorted(levels, key=str.encode)]


def test_large_integers_and_odd_numbers_rank_exactly(spark):
    # Neighbours from 2**60 on are equal as doubles.
    df = spark.range(2**60, 2**60 + 20_000).repartition(7)
    assert ordinal_rank(df, "id").where(F.col("position") != F.col("id") - 2**60 + 1).count() == 0
    odd = [(None,), (float("-inf"),), (-0.5,), (0.0,), (7.25,), (float("inf"),), (float("nan"),)]
    ranked = ordinal_rank(spark.createDataFrame(odd[::-1], "v double"), "v").orderBy("position").collect()
    assert [str(r.v) for r in ranked] == [str(v) for v, in odd]
    assert ordinal_rank(df.limit(0), "id").count() == 0


def test_ranks_of_many_wide_rows_are_complete(spark):
    n = 2_000_000
    df = spark.range(n).select(
        "id", F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id") % 1000).alias("v"), F.sha1(F.col("id").cast("string")).alias("wide"),
        F.xxhash64("id").alias("h"),
    )
    for ranked in (ordinal_rank(df, "v"), hash_rank(df.withColumn("g", F.lit("all")), "h", ["g"])):
        path = scratch_path(spark, "ranks")
        ranked.write.parquet(path)
        got = spark.read.parquet(path).agg(
            F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")
        ).first()
        assert tuple(got) == (n, n, 1, n, n)
    steps = Window.orderBy("position")
    sample = ordinal_rank(df.where("id < 20000"), "v").withColumn("before", F.lag("v").over(steps))
    assert sample.where("before > v").count() == 0


def test_positional_align_pads_shorter_list(spark):
    df = spark.createDataFrame([("d", 1, 10), ("d", 2, 11), ("o", 3, 20), ("d", 4, 12)], "roof string, id int, v int")
    got = sorted(tuple(r) for r in positional_align(df, "roof", "id", "v", ["d", "o"], ["dv", "ov"]).collect())
    assert got == [(1, 10, 20), (2, 11, None), (3, 12, None)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(size=501).round(3)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.9], ["a", "b", "c"], ["g"]).collect()}
    for g, mask in (("a", np.arange(501) % 3 != 0), ("b", np.arange(501) % 3 == 0)):
        want = np.quantile(vals[mask], [0.25, 0.5, 0.9])
        assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(want))


def test_splits_are_repeatable_and_complete(spark):
    df = spark.range(2000).withColumn("c", (F.col("id") % 3).cast("int"))
    a = random_split(df, 0.2, 5).collect()
    b = random_split(df.repartition(7), 0.2, 5).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    share = sum(r["split"] == "test" for r in a) / 2000
    assert abs(share - 0.2) < 0.01 + 3 * math.sqrt(0.16 / 2000)
    s = stratified_split(df, ["c"], 0.2, 9).collect()
    for c in range(3):
        n = sum(r["c"] == c for r in s)
        assert sum(r["c"] == c and r["split"] == "test" for r in s) == math.floor(0.2 * n + 0.5)
    s2 = stratified_split(df.repartition(3), ["c"], 0.2, 9).collect()
    assert sorted(tuple(r) for r in s) == sorted(tuple(r) for r in s2)


def test_folds_are_balanced_when_stratified(spark):
    df = spark.range(103).withColumn("c", (F.col("id") % 2).cast("int"))
    folds = assign_folds(df, 5, 3, ["c"]).groupBy("c", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in folds if r["c"] == c]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_sample_batches_exact_sizes(spark):
    df = spark.createDataFrame([(i % 7, "x") for i in range(40)], "k int, s string")
    out = sample_batches(df, 20, 5, seed=1)
    counts = {r["batch"]: r["count"] for r in out.groupBy("batch").count().collect()}
    assert counts == {b: 5 for b in range(20)}
    again = sample_batches(df.repartition(4), 20, 5, seed=1)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in again.collect())


def test_sample_batches_of_small_tables(spark):
    df = spark.range(5)
    assert sample_batches(df, 20, 5, seed=1).count() == 100
    assert sample_batches(df.limit(0), 20, 5, seed=1).count() == 0


def test_copies_share_a_fold(spark):
    df = spark.range(400).select((F.col("id") % 90).alias("a"), (F.col("id") % 2).alias("c"))
    folds = assign_folds(df, 5, 3, ["c"])
    assert folds.count() == 400
    assert folds.groupBy("a", "c").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0


def test_profiles(spark):
    df = spark.createDataFrame([(1, "a", -200.0), (None, None, 2.0), (1, "a", 3.0)], "i int, s string, d double")
    nc = {r["column"]: (r["nulls"], r["sentinels"], r["missing"]) for r in null_counts(df, -200).collect()}
    assert nc == {"i": (1, 0, 1), "s": (1, 0, 1), "d": (0, 1, 1)}
    prof = [tuple(r) for r in schema_profile(df).collect()]
    assert prof == [(1, "i", "int", 2), (2, "s", "string", 2), (3, "d", "double", 3)]
    assert {tuple(r) for r in level_counts(df, "s").collect()} == {("a", 2), (None, 1)}
    rc = row_and_distinct_counts(df).first()
    assert (rc["rows"], rc["distinct_rows"]) == (3, 3)
    assert [tuple(r) for r in value_counts(df, "s").collect()] == [("a", 2)]


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "y")], "r string, c string")
    got = {(r["r"], r["c"]): r["count"] for r in crosstab(df, "r", "c").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("b", "y"): 0}


def test_crosstab_keeps_labels_as_stored(spark):
    df = spark.createDataFrame([("a", "Sun"), ("a", "sun"), ("b", "s`n")], "r string, c string")
    assert {(r["r"], r["c"]): r["count"] for r in crosstab(df, "r", "c").where("count > 0").collect()} == {
        ("a", "Sun"): 1, ("a", "sun"): 1, ("b", "s`n"): 1,
    }
    assert crosstab(df.limit(0), "r", "c").count() == 0


def test_levels_sorted_by_bytes(spark):
    df = spark.createDataFrame([("grass",), ("FieldTurf",), (None,), ("grass",), ("Grass ",)], "s string")
    got = [tuple(r) for r in categorical_levels(df, "s").orderBy("code").collect()]
    assert got == [("FieldTurf", 0), ("Grass ", 1), ("grass", 2)]


def test_table_edits_leave_unknown_values_alone(spark):
    db = "edits_" + uuid.uuid4().hex[:8]
    catalog.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + "/" + db)
    scores = f"{db}.scores"
    try:
        catalog.create_table(spark, scores, "game BIGINT, points BIGINT, yards BIGINT")
        known = spark.createDataFrame([(70, 35, 410), (71, 3, None), (72, None, 280)], "game long, points long, yards long")
        catalog.insert_rows(spark, scores, known)
        catalog.insert_rows(spark, scores, spark.createDataFrame([(73,)], "game long"))
        catalog.delete_where(spark, scores, F.col("points") > 30)
        assert {r["game"] for r in spark.table(scores).collect()} == {71, 72, 73}
        catalog.update_where(spark, scores, {"yards": 0}, F.col("yards").isNull())
        assert {r["game"]: (r["points"], r["yards"]) for r in spark.table(scores).collect()} == {71: (3, 0), 72: (None, 280), 73: (None, 0)}
        catalog.drop_table(spark, scores)
        assert catalog.list_tables(spark, db).count() == 0
    finally:
        catalog.drop_database(spark, db)


def test_edits_of_a_partitioned_table_rewrite_only_partitions_with_edited_rows(spark):
    db = "edits_" + uuid.uuid4().hex[:8]
    catalog.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + "/" + db)
    loans = f"{db}.loans"

    def files(year):
        return {r[0] for r in spark.table(loans).where(F.col("year").eqNullSafe(year)).select(F.input_file_name()).collect()}

    def rows():
        return {tuple(r) for r in spark.table(loans).collect()}

    try:
        spark.sql(f"CREATE TABLE {loans} (id BIGINT, days INT, branch STRING, year INT) USING parquet PARTITIONED BY (branch, year)")
        data = [(1, 5, "it's", 2020), (2, None, "it's", 2021), (3, 9, None, 2022), (4, 7, "b", None), (6, 8, None, 2022), (5, 40, "b", None)]
        catalog.insert_rows(spark, loans, spark.createDataFrame(data, "id long, days int, branch string, year int"))
        kept = {y: files(y) for y in (2020, 2021, 2022, None)}
        catalog.update_where(spark, loans, {"days": 30}, F.col("days") > 30)
        assert rows() == {*data[:5], (5, 30, "b", None)}
        assert {y: files(y) == kept[y] for y in kept} == {2020: True, 2021: True, 2022: True, None: False}
        # A row that moves joins the rows of its new partition.
        catalog.update_where(spark, loans, {"branch": "it's", "year": 2020}, F.col("id") == 3)
        assert rows() == {*data[:2], (3, 9, "it's", 2020), *data[3:5], (5, 30, "b", None)}
        assert files(2021) == kept[2021]
        catalog.delete_where(spark, loans, F.col("days").isin(7, 8, 30))
        assert rows() == {*data[:2], (3, 9, "it's", 2020)}
        kept[2021] = files(2021)
        catalog.delete_where(spark, loans, F.col("days") < 10)
        assert rows() == {data[1]} and files(2021) == kept[2021]
        catalog.delete_where(spark, loans, F.col("id") == 99)
        assert rows() == {data[1]}
        columns = spark.catalog.listColumns(loans)
        assert [c.name for c in columns if c.isPartition] == ["branch", "year"]
        assert catalog.list_tables(spark, db).count() == 1
    finally:
        catalog.drop_database(spark, db)


def test_edited_table_keeps_its_location(spark):
    db = "edits_" + uuid.uuid4().hex[:8]
    root = spark.conf.get("spark.checkpoint.dir") + "/" + db
    catalog.create_database(spark, db, root)
    try:
        catalog.create_table(spark, f"{db}.t", "a BIGINT", root + "/elsewhere")
        catalog.insert_rows(spark, f"{db}.t", spark.range(5).withColumnRenamed("id", "a"))
        catalog.delete_where(spark, f"{db}.t", F.col("a") > 2)
        catalog.update_where(spark, f"{db}.t", {"a": F.col("a") + 10}, F.col("a") > 0)
        assert sorted(r["a"] for r in spark.read.parquet(root + "/elsewhere").collect()) == [0, 11, 12]
    finally:
        catalog.drop_database(spark, db)
