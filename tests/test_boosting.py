"""Tests for gradient-boosted tree regression on synthetic data."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from ordermill.ml.boosting import fit_boosted_trees
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.model import TrainingSet


@pytest.fixture(scope="module")
def examples(spark):
    """Build a training set with more rows than Spark ML samples to find split thresholds."""
    numeric_exprs = (
        "sin(id) AS x",
        "if(id % 50 = 0, null, cos(7 * id)) AS y",
        "0.1D AS flat",
    )
    categorical_exprs = (
        "string(nullif(id % 7, 0)) AS colour",
        "string(int(sqrt(id % 90))) AS shop",
    )
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "id", *numeric_exprs, *categorical_exprs
    )
    encoder = FeatureEncoder.fit(
        df, FeatureSet(("x", "y", "flat"), ("colour",), ("shop",))
    )
    target = F.expr(
        "sin(3 * x) * nvl(y, 1) + int(colour <=> '3') + int(shop = '8') + sin(id * id)"
    )
    return TrainingSet.unweighted(df, encoder, target, "id")


def test_grid_search_runs_one_job_per_tree_level_of_largest_model(spark, examples):
    def count_jobs(param_grid):
        job_group_id = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            fit_boosted_trees(examples, param_grid)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))

    assert (
        count_jobs([(5, 2), (6, 3), (5, 3)]) - count_jobs([(1, 2), (2, 3), (1, 3)])
        == 4 * 3
    )
