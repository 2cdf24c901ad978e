"""Brute-force reference searches used to validate the distributed implementations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def assert_nearest_fleets(
    result: DataFrame, records: pd.DataFrame, tolerance: float
) -> None:
    """Assert that each operator's top five peers have correct distances, within ``tolerance`` of exact k-NN."""
    actual_peers = dict(
        iter(result.toPandas().sort_values("position").groupby(["year", "operator_id"]))
    )
    for year, rows in records.dropna(subset=["operator_id", "type"]).groupby("year"):
        mixes = pd.crosstab(rows["operator_id"], rows["type"], normalize="index")
        totals = rows.groupby("operator_id")[["co2", "km"]].sum()
        efficiency = totals["co2"] / totals["km"]
        for operator, mix in mixes.iterrows() if len(mixes) > 1 else ():
            distances = pd.Series(
                np.linalg.norm(mixes.to_numpy() - mix.to_numpy(), axis=1), mixes.index
            ).drop(operator)
            peers = actual_peers.pop((year, operator))
            nearest_distances = np.sort(distances)[:5]
            assert list(peers["position"]) == list(range(1, len(nearest_distances) + 1))
            assert (
                peers["peer_operator_id"].is_unique
                and peers["distance"].is_monotonic_increasing
            )
            assert np.allclose(
                peers["distance"],
                distances[peers["peer_operator_id"]],
                rtol=1e-12,
                atol=0,
            )
            assert (peers["distance"] <= nearest_distances + tolerance + 1e-9).all()
            assert np.allclose(
                peers["weighted_efficiency"], efficiency[operator], rtol=1e-12, atol=0
            )
            assert np.allclose(
                peers["peer_efficiency"],
                efficiency[peers["peer_operator_id"]],
                rtol=1e-12,
                atol=0,
            )
    assert not actual_peers
