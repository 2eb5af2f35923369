"""Trees cut off at any depth, and parts of forests, score like models fitted that way."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.models import  tree_regressor
from quarry.operators.selection import grid_search, param_grid
from quarry.plans import wine
from tests.conftest import SF


@pytest.fixture(scope="module")
def rows(spark):
    train, test = wine.train_test(spark, SF)
    stages = wine.fit_stages(wine.colour_stages(), train)
    # Colours made harder to tell apart, so that leaves are mixed.
    noisy = F.when(F.xxhash64("density", "pH") % 5 == 0, 1 - F.col("type")).otherwise(F.col("type"))
    return [stages.transform(df).withColumn("type", noisy).cache() for df in (train, test)]


def test_grid_search_scores_every_setting(spark):
    train, _ = wine.train_test(spark, SF)
    grid = param_grid(maxDepth=[2, 5], minInstancesPerNode=[5, 50])
    result = grid_search(train, wine.alcohol_stages(), lambda p, _: tree_regressor(p["maxDepth"], p["minInstancesPerNode"], label="alcohol"), grid, k=3, metric="rmse", label="alcohol")
    alone = grid_search(train, wine.alcohol_stages(), lambda p, _: tree_regressor(5, 50, label="alcohol"), [grid[3]], k=3, metric="rmse", label="alcohol")
    assert result.table.count() == 4
    assert result.table.where("maxDepth = 5 AND minInstancesPerNode = 50").first().mean_rmse == pytest.approx(alone.best_score)
