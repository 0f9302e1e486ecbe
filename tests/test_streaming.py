"""Deliveries made up here, read in an order other than that of their loading."""

import datetime as dt
import random
from types import SimpleNamespace

import pandas as pd
import pytest
from shelfcast.streaming.sales import _store_day_totals, daily_store_sales_stream

START = dt.datetime(2017, 3, 1)


def rows():
    rng = random.Random(6)
    out = []
    for i in range(400):
        day = START + dt.timedelta(days=rng.randrange(30))
        loaded = day + dt.timedelta(days=1 + rng.randrange(5), seconds=i)
        out.append((i, day.date().isoformat(), rng.randrange(3), rng.choice(["TEA", "RICE"]), float(rng.randrange(1, 90)), "0", loaded))
    return out


def totals(deliveries):
    best = {}
    for i, day, store, family, sales, _, loaded in deliveries:
        best[store, day, family] = max(best.get((store, day, family), (START, -1, 0)), (loaded, i, sales))
    out = {}
    for (store, day, _), (_, _, sales) in best.items():
        total, n = out.get((store, day), (0.0, 0))
        out[store, day] = total + sales, n + 1
    return out


def test_stores_of_a_block_share_the_state_of_a_day():
    state = SimpleNamespace(hasTimedOut=False, exists=False, getCurrentWatermarkMs=lambda: 0, setTimeoutTimestamp=lambda ms: None)
    state.update = lambda new: vars(state).update(exists=True, get=new)

    def totals(*rows):
        columns = ["store_nbr", "family", "loaded_us", "id", "sales"]
        found = pd.concat(_store_day_totals((0, START.date()), [pd.DataFrame(rows, columns=columns).assign(deadline_ms=9)], state))
        return {(r.store_nbr, r.total_sales, r.n_families) for r in found.itertuples()}

    assert totals((1, "A", 5, 1, 2.0), (1, "B", 5, 2, 3.0), (2, "A", 5, 3, 4.0)) == {(1, 5.0, 2), (2, 4.0, 1)}
    assert totals((1, "A", 6, 4, 7.0), (1, "B", 4, 5, 9.0)) == {(1, 10.0, 2)}  # a correction and an older row
    assert totals((2, "B", 6, 6, 1.0)) == {(2, 5.0, 2)}
