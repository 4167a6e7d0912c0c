from contrail.models import flights as models
from contrail.sources import stored
from tests.conftest import data_dir


def test_cancellation_model_beats_chance(spark):
    # Cancellations are rare (about 2%), so the held-out set needs the larger tables.
    flights = stored.ontime(spark, data_dir("sf0.1"))
    scored = models.score_cancellations(models.fit_cancellation_model(flights), flights)
    assert scored.count() == flights.count()
    assert scored.where("p_cancel < 0 OR p_cancel > 1").count() == 0
    assert models.cancellation_auc(scored) > 0.55


def test_delay_model_beats_the_mean(spark, small_dir):
    flights = stored.ontime(spark, small_dir)
    scored = models.score_arrival_delays(models.fit_arrival_delay_model(flights), flights)
    assert scored.count() == flights.count()
    rmse, spread = models.arrival_delay_rmse(scored)
    assert rmse < 0.8 * spread
    missing = flights.where(" OR ".join(f"{c} IS NULL" for c in models.DELAY_NUMBERS)).count()
    assert scored.where("predicted_arr_delay IS NULL").count() == missing


def test_split_is_stable(spark, small_dir):
    flights = stored.ontime(spark, small_dir)
    a = flights.select(models.split_of(flights.columns).alias("s")).groupBy("s").count().collect()
    b = flights.repartition(7).select(models.split_of(flights.columns).alias("s")).groupBy("s").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
