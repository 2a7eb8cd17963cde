"""Check every registered query against its reference SQL."""

from __future__ import annotations

import pytest

from forecourt.queries.catalog import discover_queries
from forecourt.queries.statements import load_query_sql
from tests.comparison import assert_matches_reference_sql, connect

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if load_query_sql(query) or load_query_sql(query, "_fixed_columns")
]

# Synthetic skew and dirty data: a third of the rows share one hot key, and some values are missing or duplicated.
SKEWED_TABLE_SQL = {
    "observations": """
        SELECT * REPLACE (
            IF(hash(observation_no) % 29 = 0, NULL, observation_no) AS observation_no,
            IF(hash(observation_no) % 3 = 0, (SELECT min(service_station_no) FROM stations), service_station_no)
                AS service_station_no
        ) FROM observations
        UNION ALL FROM observations WHERE hash(observation_no) % 31 = 0""",
    "prices": """
        SELECT * REPLACE (
            IF(hash(observation) % 3 = 1, (SELECT mode(observation) FROM prices), observation) AS observation,
            IF(hash(price, observation) % 37 = 0, 'inf'::DOUBLE, price) AS price
        ) FROM prices""",
    "feed_messages": """
        SELECT * REPLACE (
            IF(hash(seq) % 3 = 0, regexp_replace(regexp_replace(payload,
                '"(stationcode|code)": "[^"]*"', '"\\1": "' || (SELECT min(code) FROM stored_stations) || '"'),
                '"fueltype": "[^"]*"', '"fueltype": "U91"'), payload) AS payload
        ) FROM feed_messages""",
    "stored_prices": """
        FROM (
            SELECT * REPLACE (
                IF(hash(price_id) % 3 = 0, (SELECT min(code) FROM stored_stations), stationcode) AS stationcode,
                IF(hash(price_id) % 3 = 0, 'U91', fueltype) AS fueltype,
                IF(hash(price_id) % 41 = 0, 'nan'::DOUBLE, price) AS price
            ) FROM stored_prices
        ) QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated ORDER BY price_id) = 1""",
    "stored_stations": "FROM stored_stations WHERE code <> (SELECT max(stationcode) FROM stored_prices)",
}
UNCHANGED_TABLES = ("fuels", "companies", "stations", "snapshots", "relay_messages")
SKEW_PRONE_QUERIES = [
    "wide_prices",
    "bucketed_wide_prices",
    "history_describe",
    "price_box_outliers",
    "feed_quarantine_summary",
    "gate_loss_by_station",
    "station_change_history",
    "series_values_or_zero",
    "price_upsert",
    "price_change_profile",
    "time_weighted_daily_price",
    "dashboard_price_history",
    "dashboard_kpi_backfill",
    "history_plus_live",
    "nearby_cheapest_station",
    "series_high_water_stream",
    "enrich_current_station_stream",
    "price_series_stream",
]


@pytest.fixture(scope="module")
def lopsided_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("lopsided")
    with connect(small_dir) as connection:
        for name, statement in {
            **SKEWED_TABLE_SQL,
            **{name: f"FROM {name}" for name in UNCHANGED_TABLES},
        }.items():
            connection.execute(f"COPY ({statement}) TO '{output_dir}/{name}.parquet'")
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, name):
    result = QUERIES[name](spark, small_dir)
    assert_matches_reference_sql(QUERIES[name], result, small_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", SKEW_PRONE_QUERIES)
def test_query_matches_reference_sql_on_skewed_data_without_broadcast(
    spark, no_broadcast, lopsided_dir, name
):
    assert_matches_reference_sql(
        QUERIES[name], QUERIES[name](spark, lopsided_dir), lopsided_dir
    )
