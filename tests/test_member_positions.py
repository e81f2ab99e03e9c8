"""Members' positions against the leading direction computed directly, and on hand-made votes."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tallyframe.plans.assembly import options_cast
from tallyframe.plans.positions import main_direction, member_positions
from tallyframe.sources.tables import assembly_docs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_separate_members_as_well_as_possible(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    votes: dict = {}
    for r in options_cast(assembly_docs(spark, data_dir)).collect():
        if r.option in ("A favor", "En contra"):
            votes.setdefault((r.committee_id, r.vote_id), {})[r.member] = 1 if r.option == "A favor" else -1
    found = {r.member_id: r for r in member_positions(spark, data_dir).collect()}
    ids = sorted({m for v in votes.values() for m in v})
    assert sorted(found) == ids and all(found[m].votes == sum(m in v for v in votes.values()) for m in ids)
    cells = np.array([[v[m] - np.mean(list(v.values())) if m in v else 0 for m in ids] for v in votes.values()])
    place = np.array([found[m].position for m in ids])
    assert abs((place ** 2).sum() - 1) < 1e-9 and place[np.abs(place).argmax()] > 0
    assert ((cells @ place) ** 2).sum() >= 0.999999 * np.linalg.svd(cells, compute_uv=False)[0] ** 2


def test_the_first_of_equally_far_members_is_positive():
    two_sides = np.array([1.0, 1.0, -1.0, -1.0])
    assert np.allclose(main_direction(np.outer(two_sides, two_sides)), two_sides / 2)
