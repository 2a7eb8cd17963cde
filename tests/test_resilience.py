"""Check that losing shuffle files, as on executor loss, triggers stage retries without changing results."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from forecourt.queries import dashboard, feed, maps, store
from tests.comparison import assert_matches_reference_sql


def failed_stage_attempts(spark: SparkSession) -> set[tuple[int, int]]:
    jvm = spark._jvm
    status_store = spark.sparkContext._jsc.sc().statusStore()
    status_filter = jvm.java.util.Collections.singletonList(
        jvm.org.apache.spark.status.api.v1.StageStatus.FAILED
    )
    stages = status_store.stageList(
        status_filter,
        False,
        False,
        spark.sparkContext._gateway.new_array(jvm.double, 0),
        None,
    )
    return {
        (stages.apply(i).stageId(), stages.apply(i).attemptId())
        for i in range(stages.size())
    }


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set]:
    """Repeatedly unregister all shuffle output until a stage fails. Yield a set that collects the failed attempts."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    prior_failures = failed_stage_attempts(spark)
    new_failures = set()

    def drop_shuffle_outputs():
        while not new_failures and not stop_event.wait(0.05):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            new_failures.update(failed_stage_attempts(spark) - prior_failures)

    fault_thread = threading.Thread(target=drop_shuffle_outputs)
    fault_thread.start()
    try:
        yield new_failures
    finally:
        stop_event.set()
        fault_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_price_history,
        feed.high_water_filter,
        store.price_upsert,
        maps.station_proximity_clusters,
    ],
    ids=lambda query: query.__name__,
)
def test_stage_retries_do_not_change_results(spark, medium_dir, no_broadcast, query):
    with losing_shuffles(spark) as failed_attempts:
        for _ in range(10):
            assert_matches_reference_sql(query, query(spark, medium_dir), medium_dir)
            if failed_attempts:
                break
    assert failed_attempts
