"""Check the spatial reports against brute force, using synthetic stations at edge-case coordinates."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt import schemas
from forecourt.operators.components import connected_components
from forecourt.plans import local_markets, maps
from tests.builders import stored_station, table
from tests.comparison import assert_same_rows, rows_of

INVALID_COORDINATE_STATIONS = [
    stored_station("far", latitude=999),
    stored_station("nan", latitude=float("nan")),
]


@pytest.fixture(scope="module")
def places() -> np.ndarray:
    rng = np.random.default_rng(4)
    return np.concatenate(
        [
            rng.normal([-33.87, 151.2], 0.03, (220, 2)),
            rng.normal([-33.8, 151.1], 0.001, (40, 2)),
            np.zeros((30, 2)),
            np.column_stack(
                [np.full(12, 10.0), (np.arange(12) * 0.008 + 359.95) % 360 - 180]
            ),
            np.column_stack([rng.uniform(89.97, 90, 12), rng.uniform(-180, 180, 12)]),
            [[90, 0], [90, 120], [-45, 7]],
        ]
    )


@pytest.fixture(scope="module")
def km(places) -> np.ndarray:
    latitude, longitude = np.radians(places).T
    lon_term = (
        np.cos(latitude)
        * np.cos(latitude[:, None])
        * np.sin((longitude - longitude[:, None]) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    np.sin((latitude - latitude[:, None]) / 2) ** 2 + lon_term, 1
                )
            )
        )
    )


def brand_of(station_index: int) -> str | None:
    return ["Alder", "Birch", "alder", None][station_index % 4]


def station_table(spark, places, reverse=False):
    rows = [
        stored_station(str(index), brand_of(index), *coords)
        for index, coords in enumerate(places)
    ] + INVALID_COORDINATE_STATIONS
    return table(spark, rows[::-1] if reverse else rows, schemas.STORED_STATIONS)


@pytest.mark.parametrize("crowd", [12, 10_000])
def test_nearby_competitors_match_brute_force(spark, places, km, crowd):
    rng = random.Random(6)
    station_prices = [
        (index, fuel, float(rng.randint(170, 180)))
        for index in range(len(places))
        for fuel in ("U91", "DL")
        if rng.random() < 0.8
    ]
    expected = []
    for index, fuel, price in station_prices:
        competitors = [
            (p, str(n))
            for n, f, p in station_prices
            if f == fuel and n != index and km[index, n] <= 5
        ]
        best_price, best_code = min(competitors, default=(None, None))
        expected.append(
            (
                str(index),
                fuel,
                price,
                len(competitors),
                sum(p < price for p, _ in competitors),
                best_code,
                best_price,
            )
        )

    rows = [(str(index), fuel, price) for index, fuel, price in station_prices] + [
        ("far", "U91", 1.0)
    ]
    prices = table(spark, rows, "code string, fueltype string, price double")
    assert_same_rows(
        rows_of(
            local_markets.find_nearby_competitors(
                prices, station_table(spark, places), 5.0, crowd
            )
        ),
        expected,
    )


@pytest.mark.parametrize("crowd", [12, 10_000])
def test_local_markets_match_brute_force(spark, places, km, crowd):
    reachable = km <= 1
    for _ in range(9):
        reachable = reachable.astype(float) @ reachable > 0
    expected = [
        (
            str(index),
            min(map(str, members)),
            len(members),
            len({brand_of(member) for member in members} - {None}),
        )
        for index, members in enumerate(map(np.flatnonzero, reachable))
    ]
    assert_same_rows(
        rows_of(
            local_markets.proximity_clusters(station_table(spark, places), 1.0, crowd)
        ),
        expected,
    )


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(8).sample(range(-500, 500), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = table(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_same_rows(rows_of(connected_components(edges, task_edges=60)), expected)


def test_radius_clusters_satisfy_invariants_regardless_of_input_order(
    spark, places, km
):
    rows = rows_of(local_markets.radius_clusters(station_table(spark, places), 2.0))
    assert sorted(int(row[0]) for row in rows) == list(range(len(places)))
    centres = [int(code) for code, _, _, is_centre, _, _ in rows if is_centre]
    assert (km[np.ix_(centres, centres)] + 3 * np.eye(len(centres)) > 2).all()
    sizes = Counter(row[4] for row in rows)
    for code, _, _, is_centre, centre, size in rows:
        assert (
            int(centre) in centres
            and is_centre == (code == centre)
            and size == sizes[centre]
        )
        assert km[int(code), int(centre)] <= min(2, km[int(code), centres].min() + 1e-6)
    assert rows == rows_of(
        local_markets.radius_clusters(station_table(spark, places, reverse=True), 2.0)
    )


def test_clusters_are_nested_across_zoom_levels(spark, places):
    markers = station_table(spark, places)
    clusters = maps.zoom_hierarchy(
        markers.union(markers.filter("code = '0'"))
    ).collect()
    children_by_parent = defaultdict(list)
    for cluster in clusters:
        children_by_parent[cluster.parent_id].append(cluster)
    assert len({cluster.cluster_id for cluster in clusters}) == len(clusters)
    assert (
        sum(cluster.markers for cluster in children_by_parent[None]) == len(places) + 1
    )
    assert sum(cluster.stations for cluster in children_by_parent[None]) == len(places)

    for cluster in clusters:
        children = children_by_parent[cluster.cluster_id]
        assert cluster.south - 1e-9 <= cluster.latitude <= cluster.north + 1e-9
        assert (cluster.code is not None) == (cluster.stations == 1)
        if cluster.zoom == maps.MAX_ZOOM:
            assert not children and cluster.expansion_zoom is None
        else:
            assert sum(child.markers for child in children) == cluster.markers
            assert cluster.expansion_zoom == (
                cluster.zoom + 1 if len(children) > 1 else children[0].expansion_zoom
            )
