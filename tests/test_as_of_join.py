"""The as-of join against a plain search, with ties, null keys and one busy device."""

import datetime as dt
import random

from sensorlake.operators.ordered import as_of_join

T0 = dt.datetime(2026, 2, 2)


def test_as_of_join_equals_a_plain_search(spark, capsys):
    rng = random.Random(3)
    pick = lambda n: [(rng.choice(["busy"] * 8 + ["a", "b", "A", "", None]), T0 + dt.timedelta(minutes=rng.randrange(900) * 2), k) for k in range(n)]
    left, right = pick(500), pick(200)
    left_rows = spark.createDataFrame(left, "device string, at timestamp, n long")
    right_rows = spark.createDataFrame(right, "device string, since timestamp, room long")
    joined = as_of_join(left_rows, right_rows, ["device"], "at", "since", "stay", ["room"])
    found = {r.n: None if r.stay is None else (r.stay.since, r.stay.room) for r in joined.collect()}
    assert len(found) == len(left) and joined.columns == ["device", "at", "n", "stay"]
    for device, at, n in left:
        assert found[n] == max(((since, room) for d, since, room in right if d == device and since <= at), default=None)
    assert as_of_join(left_rows, right_rows.limit(0), ["device"], "at", "since", "stay").where("stay is not null").isEmpty()

    joined.explain()
    whole_rows = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "_inside" in line]
    assert whole_rows and all("_hour" in line.split("], [")[1] for line in whole_rows)  # the busy device is split
