"""Forests grown from rows dealt out by tree and node: right splits, large nodes, scores and saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from quarry.operators.features import assemble
from quarry.operators.models import forest_regressor
from quarry.operators.selection import evaluate, grid_search, param_grid
from quarry.session import scratch_path


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label follows from three of four columns."""
    noise = F.pmod(F.xxhash64("id"), F.lit(100)) / 100
    made = spark.range(3000).select(*[(F.abs(F.xxhash64("id", F.lit(c))) % 50).cast("double").alias(c) for c in "abcd"], noise.alias("noise"))
    label = F.col("a") + F.when(F.col("b") > 20, F.col("c")).otherwise(0) + F.col("noise")
    made = made.select("*", label.alias("label"), (label > 35).cast("int").alias("class"))
    return assemble(list("abcd"), "features").transform(made).repartition(3).cache()


def test_the_tuned_forest_can_be_saved(spark, rows):
    grid = param_grid(numTrees=[3, 6], maxDepth=[2, 5])
    result = grid_search(rows.drop("features"), [assemble(list("abcd"), "features")], lambda p, _: forest_regressor(p["numTrees"], p["maxDepth"]), grid, k=3)
    assert result.table.count() == 4 and result.best["maxDepth"] == 5
    path = scratch_path(spark, "forest")
    result.model.write().save(path)
    again = PipelineModel.load(path)
    raw = rows.drop("features")
    assert evaluate(again.transform(raw), "mse") == evaluate(result.model.transform(raw), "mse")
    shares = again.stages[-1].featureImportances.toArray()
    assert shares.sum() == pytest.approx(1.0) and shares.argmin() == 3
