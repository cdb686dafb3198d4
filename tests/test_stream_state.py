"""Test that legs sharing a state row are processed together but stay isolated. All test data is synthetic."""

import random

import numpy as np
import pytest
from tripgrid.streaming import state


@pytest.mark.parametrize("reach", [10, 2**50, 2**63 - 4])
def test_argsort_is_exact_and_stable_for_any_timestamp_range(reach):
    rng = np.random.default_rng(1)
    group = rng.integers(300, size=20_000)
    lat = rng.choice([-1.5, 0.0, 2.5], 20_000)
    ts = rng.choice([-reach, 0, reach], 20_000) + rng.integers(3, size=20_000)
    assert (
        state.argsort_by_group_and_time(group, ts, lat).tolist()
        == np.lexsort((lat, ts, group)).tolist()
    )
