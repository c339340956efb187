"""Alerts for orders that stand still, whatever the order in which changes arrive."""

from __future__ import annotations

import datetime as dt
import random

from dispatchlens.session import new_work_dir
from dispatchlens.streaming.streams import CHANGES_SCHEMA, parquet_stream, stalled_order_alerts

LIMIT = dt.timedelta(days=30)


def alerts_of(rows):
    """Every change held against all others of its order."""
    changes = {(o, n, s, dt.datetime.fromisoformat(t)) for o, n, s, t in rows if t}
    now = max(t for *_, t in changes)
    found = set()
    for order, n, status, since in changes:
        until = min((t for o, m, _, t in changes if o == order and m > n), default=now)
        if until - since > LIMIT and status not in ("delivered", "canceled", "unavailable"):
            found.add((order, n, status, since, since + LIMIT))
    return found


def test_alerts_after_each_wave_equal_those_of_all_rows_so_far(spark):
    rng = random.Random(2)
    day = lambda: f"2022-{rng.randint(1, 6):02d}-{rng.randint(1, 28):02d} 10:00:00"
    rows = [(f"o{i}", n, rng.choice(["created", "shipped", "delivered", "lost"]), rng.choice([day(), day(), day(), None, ""])) for i in range(40) for n in range(1, rng.randint(2, 6))]
    rows += rows[:20]
    rng.shuffle(rows)
    work = new_work_dir(spark, "alerts")
    arrived = []
    for wave in (rows[:50], rows[50:90], [], rows[90:]):
        arrived += wave
        if wave:
            spark.createDataFrame(wave, CHANGES_SCHEMA).coalesce(2).write.mode("append").parquet(f"{work}/changes.parquet")
        found = stalled_order_alerts(spark, parquet_stream(spark, work, "changes", CHANGES_SCHEMA), f"{work}/orders", f"{work}/checkpoint").collect()
        assert len(found) == len(alerts_of(arrived))
        assert {tuple(r) for r in found} == alerts_of(arrived)
