"""Check both nearest-neighbour searches against brute force, partitioning the data as finely as for a large fleet."""

import random

import pandas as pd
import pytest

from peerlens.operators.fleet_mix import find_nearest_fleets
from peerlens.operators.metrics import normalize
from peerlens.operators.neighbours import score_against_neighbours
from peerlens.plans.inputs import load_normalized_records
from peerlens.plans.peers_sql import NEAREST_PEER_BENCHMARK
from tests.support.all_pairs import assert_nearest_fleets
from tests.support.inputs import make_dataframe, make_record, write_datasets
from tests.support.results import assert_same_rows, connect


@pytest.mark.parametrize("points_per_strip", [25, 150, 10_000])
def test_nearest_vehicles_match_brute_force(spark, tmp_path, points_per_strip):
    rng = random.Random(4)
    points = [
        *[("spread", rng.gauss(30, 3), rng.randrange(8)) for _ in range(900)],
        *[("spread", size, 3) for size in (29.0, 31.0) for _ in range(300)],
        *[("spread", 33 + rng.random() / 300, 4) for _ in range(200)],
        *[
            ("spread", 4000.0, 2),
            ("spread", 30.0, 101),
            ("spread", -0.0, -2),
            ("spread", 0.0, -2),
        ],
        *[("lattice", float(rng.randrange(12)), rng.randrange(12)) for _ in range(400)],
        *[
            ("between crowds", size, 1)
            for size in [10.0] * 21 + [11.0] + [12.0] * 40 + [20.0] * 20
        ],
        *[("few", float(size), size) for size in range(5)],
        ("lone", 1.0, 1),
    ]
    records = [
        make_record(
            i,
            type=vehicle_type,
            size=size,
            age=age,
            co2=float(rng.choice([3, rng.randint(1, 40)])),
        )
        for i, (vehicle_type, size, age) in enumerate(points)
    ]
    data_dir = write_datasets(tmp_path, entity_year=records)
    scored_df = score_against_neighbours(
        load_normalized_records(spark, data_dir), points_per_strip=points_per_strip
    )
    assert_same_rows(scored_df, connect(data_dir).sql(NEAREST_PEER_BENCHMARK))


@pytest.mark.parametrize("tolerance", [0.0, 0.04])
def test_nearest_fleets_match_brute_force(spark, tolerance):
    rng = random.Random(5)
    fleets = {
        (f"op{n}", 2020): rng.choices("abcde", [8, 4, 2, 1, 1], k=n % 17 + 1)
        for n in range(400)
    }
    fleets |= {
        ("op1", 2021): "ab",
        ("op2", 2021): "z",
        ("op3", 2021): "e",
        ("alone", 2022): "a",
    }
    records = [
        make_record(
            f"{operator_id}/{i}",
            year,
            operator_id=operator_id,
            type=vehicle_type,
            co2=rng.random(),
        )
        for (operator_id, year), vehicle_types in fleets.items()
        for i, vehicle_type in enumerate(vehicle_types)
    ]
    nearest_df = find_nearest_fleets(
        normalize(make_dataframe(spark, "entity_year", records)),
        tolerance=tolerance,
        mixes_per_cell=12,
    )
    assert_nearest_fleets(nearest_df, pd.DataFrame(records), tolerance)
