"""Sizes of training partitions, and the scores kept with a forecast."""

from cargolens.operators.delivery import ROWS_PER_TRAINING_PARTITION, training_partitions
from cargolens.plans import demand


def test_partitions_follow_the_rows():
    assert training_partitions(10_000 * ROWS_PER_TRAINING_PARTITION) == 10_000


def test_forecast_keeps_the_scores_of_its_model(spark, data_root):
    folder, quick = f"{data_root}/sf0.001", {"maxIter": 2, "maxDepth": 2}
    demand.demand_forecast(spark, folder, horizon=1, params=quick)
    kept = demand.forecast_scores(spark, folder, params=quick)
    expected = demand.demand_model_evaluation(spark, folder, params=quick)
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))
