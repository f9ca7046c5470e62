"""The reporting cube against plain Python sums over the labelled plays."""

from collections import defaultdict
from itertools import product

import pytest

from sparkfold.plans import cube
from sparkfold.plans.dimensions import unique_listeners, unique_tracks
from sparkfold.plans.mart_exports import load_devices_spool
from sparkfold.plans.plays import load_plays
from tests.conftest import folder
from tests.test_mart_jobs import PLAYS, play


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_subset_of_labels_has_its_totals(spark, scale):
    tables = folder(scale)
    countries = {r.user_id: r.signup_country for r in unique_listeners(spark, tables).collect()}
    genres = {r.content_id: r.genre for r in unique_tracks(spark, tables).collect()}
    devices = {}
    for r in load_devices_spool(spark, tables).collect():
        devices[r.device_id] = max(devices.get(r.device_id, ""), r.device_type)
    devices.pop("", None)
    expected = defaultdict(lambda: [0, set(), 0.0])
    for r in load_plays(spark, tables).collect():
        labels = (r.play_date.strftime("%Y-%m") if r.play_date else "Inconnu", countries.get(r.user_id, "Inconnu"),
                  genres.get(r.content_id, "Inconnu"), devices.get(r.device_id, "Inconnu"))
        for kept in product([True, False], repeat=4):
            total = expected[tuple(v if k else None for v, k in zip(labels, kept))]
            total[0] += 1
            total[1].add(r.user_id)
            total[2] += r.revenue_usd
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.mart_cube(spark, tables).collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: (n, len(who)) for k, (n, who, _) in expected.items()}
    assert all(found[k][2] == pytest.approx(revenue) for k, (_, _, revenue) in expected.items())


def test_cube_repeats_no_listeners(spark):
    """All 16 subsets count distinct listeners; a row for each would be many times the plays."""
    plays = spark.createDataFrame([play("u", "a"), play("u", "b"), play("u", "a", "2024-02-01"), play("v", "b")], PLAYS)
    listeners = spark.createDataFrame([("u", "FR")], "user_id string, signup_country string")
    tracks = spark.createDataFrame([("a", "pop"), ("b", "rock")], "content_id string, genre string")
    exports = spark.createDataFrame([], "file_name string, line_no long, line string")
    rows = cube.mart_cube_of(plays, listeners, tracks, exports)
    totals = {tuple(r)[:3]: (r.plays, r.listeners) for r in rows.where("device_type is null").collect()}
    assert totals[None, None, None] == (4, 2) and totals[None, "FR", None] == (3, 1)
    assert totals["2024-01", None, None] == (3, 2) and totals[None, None, "pop"] == (2, 1)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not [line for line in repeated if "user_id" in line]
