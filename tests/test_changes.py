"""Change semantics: laws of current state, and brute-force checks of the
history, price-period and daily-snapshot jobs.  Records are made up for the
tests, or read from the small test tables."""

import datetime as dt

from tests.conftest import envelope, records_df
from tributary.operators import changes as C
from tributary.operators.envelope import entity_events, parse_envelope
from tributary.plans.common import typed_events
from tributary.plans.specs import PRODUCT

P = PRODUCT.topic


def _current(spark, recs):
    ev = entity_events(parse_envelope(records_df(spark, recs)), PRODUCT)
    return sorted(tuple(r) for r in C.current_state(ev, PRODUCT).collect())


def test_latest_wins_by_lsn_and_deletes(spark):
    recs = [
        (P, envelope("r", {"productid": 1, "name": "a", "price": 1.0}, lsn=10), 0, 0, 0),
        (P, envelope("u", {"productid": 1, "name": "b", "price": 2.0}, lsn=30), 0, 1, 1),
        # older update arriving later must not win
        (P, envelope("u", {"productid": 1, "name": "stale", "price": 9.0}, lsn=20), 0, 2, 2),
        (P, envelope("r", {"productid": 2, "name": "x", "price": 5.0}, lsn=10), 0, 3, 0),
        (P, envelope("d", None, {"productid": 2}, lsn=40), 0, 4, 3),
        # an update older than the delete arrives after it: key stays deleted
        (P, envelope("u", {"productid": 2, "name": "late", "price": 6.0}, lsn=35), 0, 5, 4),
        (P, envelope("r", {"productid": 3, "name": "y", "price": None}, lsn=10), 0, 6, 0),
        (P, envelope("d", None, {"productid": 3}, lsn=20), 0, 7, 1),
        (P, envelope("c", {"productid": 3, "name": "back", "price": 7.5}, lsn=50), 0, 8, 5),
    ]
    expected = [(1, "b", None, 2.0), (3, "back", None, 7.5)]
    assert _current(spark, recs) == expected
    # order of records, exact repeats and redeliveries do not matter
    shuffled = list(reversed(recs)) + [recs[1], (P, recs[1][1], 1, 99, 500)]
    assert _current(spark, shuffled) == expected


def _brute_events(spark, folder):
    ev = typed_events(spark, folder, PRODUCT)
    return [r.asDict() for r in ev.select("key_id", "lsn", "source_ts_ms", "offset", "partition",
                                           "op", "has_after", "price").collect()]
