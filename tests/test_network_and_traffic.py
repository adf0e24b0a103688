"""Connections, flights in the air, outages, steady periods, importance and names against brute force.

All flights, carriers, airports and polls here are made up for the tests.
"""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tarmac.operators import facts, feed_health, network, punctuality, traffic
from tarmac.schemas import FLIGHTS

HUB = "BLR"
START = datetime(2024, 1, 1)


def minutes(n):
    return timedelta(minutes=n)


def percent(part, whole):
    """Rounded half away from zero to two places, from the exact fraction."""
    return int(Fraction(part * 10_000, whole) + Fraction(1, 2)) / 100 if whole else None


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(900):
        ends = rng.choice([(HUB, rng.choice(["AAA", "BBB", "CCC", None])), (rng.choice(["AAA", "BBB", "CCC", None]), HUB), (HUB, HUB)])
        leaves = START + minutes(rng.randrange(0, 5 * 1440, 5))
        lands = leaves + minutes(rng.choice([0, 30, 60, 95, 300, 2000]))
        late = lambda: minutes(rng.choice([-20, 0, 5, 16, 90]))
        out.append((
            i, rng.choice(["ZZ1", "ZZ2", "YYA7", "yy3"]), None, *ends, leaves, rng.choice([None, leaves + late()]),
            rng.choice([None, lands, lands]), rng.choice([None, lands + late()]), rng.choice(["landed", "active", "cancelled", "Cancelled", None]), START,
        ))
    return out


@pytest.fixture(scope="module")
def hub_rows(spark, rows):
    return facts.flight_facts(spark.createDataFrame(rows, FLIGHTS), HUB).cache()


def test_connections_of_a_crowded_day_are_counted_without_being_formed():
    n = 30_000  # 900 million connections
    arrivals = pd.DataFrame({"origin": "AAA", "due": range(n), "landed": range(n), "known": True, "runs": True})
    departures = pd.DataFrame({"destination": "BBB", "leaves": range(n, 2 * n), "left": range(n, 2 * n), "known": True, "runs": True})
    found = traffic.count_connections(arrivals, departures, 1, 2 * n)
    assert found.values.tolist() == [["AAA", "BBB", n * n, n * n, 0]]
    departures["left"] -= n
    found = traffic.count_connections(arrivals, departures, 1, 2 * n)
    assert found.values.tolist() == [["AAA", "BBB", n * n, n * n, n * (n + 1) // 2]]


def test_missed_connections(hub_rows):
    want, flights = defaultdict(Counter), hub_rows.collect()
    for a in flights:
        for b in flights:
            if a.id == b.id or a.airline_iata != b.airline_iata or a.arr_iata != HUB or b.dep_iata != HUB or not a.scheduled_arrival:
                continue
            wait = b.scheduled_departure - a.scheduled_arrival
            if None in (a.dep_iata, b.arr_iata) or a.dep_iata == b.arr_iata or not minutes(45) <= wait <= minutes(180):
                continue
            both = a.actual_arrival and b.actual_departure
            missed = "cancelled" in (a.flight_status, b.flight_status) or bool(both and b.actual_departure - a.actual_arrival < minutes(45))
            want[a.airline_iata, a.dep_iata, b.arr_iata].update(planned=1, judged=int(bool(missed or both)), missed=int(missed))
    result = {tuple(r)[:3]: tuple(r)[3:] for r in traffic.missed_connections(hub_rows, HUB).collect()}
    assert len(want) > 10
    assert result == {k: (v["planned"], v["judged"], v["missed"], percent(v["missed"], v["judged"])) for k, v in want.items()}


def test_airborne_by_hour(hub_rows):
    flying = [(r.dep_event_ts, r.arr_event_ts) for r in hub_rows.collect() if r.arr_event_ts and r.arr_event_ts > r.dep_event_ts and r.flight_status != "cancelled"]
    result = {r.hour: r for r in traffic.airborne_by_hour(hub_rows).collect()}
    hour, hours = START - timedelta(days=1), 0
    while hour < START + timedelta(days=9):
        end = hour + minutes(60)
        inside = [(max(a, hour), min(b, end)) for a, b in flying if a < end and b > hour]
        if inside:
            hours += 1
            counts = {t: sum(a <= t < b for a, b in inside) for t in {a for a, _ in inside} | {hour}}
            peak = max(counts.values())
            assert (result[hour].peak_flights, result[hour].peak_at) == (peak, min(t for t, n in counts.items() if n == peak))
            assert result[hour].mean_flights == pytest.approx(sum((b - a).total_seconds() for a, b in inside) / 3600)
        hour = end
    assert len(result) == hours > 100


# Minutes at which polls took place, and whether each failed; then the outages:
# last and next success, failed polls, silence, first error.
OUTAGES = [
    ([(0, 0), (10, 0), (20, 0)], []),
    ([(0, 1), (10, 0), (20, 1), (30, 1), (40, 0), (50, 1)], [(None, 10, 1, False, "e0"), (10, 40, 2, False, "e20"), (40, None, 1, False, "e50")]),
    ([(0, 1), (10, 1)], [(None, None, 2, False, "e0")]),
    ([(0, 0), (10, 0), (20, 0), (41, 0), (51, 0)], [(20, 41, 0, True, None)]),
    ([(0, 0), (10, 0), (20, 0), (40, 0), (50, 0)], []),
    ([(1400, 0), (1420, 1), (1440, 1), (1460, 0), (1480, 0), (5000, 1), (5020, 0)], [(1400, 1460, 2, False, "e1420"), (1480, 5020, 1, True, "e5000")]),
    ([], []),
]


@pytest.mark.parametrize("polls, outages", OUTAGES)
def test_feed_outages(spark, polls, outages):
    table = spark.createDataFrame(
        [(i, bool(failed), f"e{at}" if failed else None, START + minutes(at)) for i, (at, failed) in enumerate(polls)],
        "poll_id long, failed boolean, error_code string, first_fetched_at timestamp_ntz",
    )
    at = lambda t: None if t is None else START + minutes(t)
    want = [
        (i, at(a), at(b), None if a is None or b is None else (b - a) * 60.0, failed, silent, code)
        for i, (a, b, failed, silent, code) in enumerate(outages, 1)
    ]
    assert [tuple(r) for r in feed_health.feed_outages(table).orderBy("outage").collect()] == want


def test_steady_periods_equal_all_cuts():
    rng = random.Random(8)
    for trial in range(150):
        n = rng.randrange(1, 9)
        flights = np.array([rng.choice([1, 40, 200]) for _ in range(n)])
        on_time = np.array([rng.choice([0, 0.5, 1]) * f if trial % 2 else f for f in flights]).astype(int)

        def total(cut):
            score = 0.0
            for a, b in zip(cut, [*cut[1:], n]):
                m, k = int(flights[a:b].sum()), int(on_time[a:b].sum())
                score += sum(x * np.log(x / m) for x in (k, m - k) if x) - punctuality.PERIOD_COST
            return score

        cuts = [[0, *more] for size in range(n) for more in combinations(range(1, n), size)]
        best = max(map(total, cuts))
        assert punctuality.steady_periods(flights, on_time) == min((c for c in cuts if total(c) >= best - 1e-6), key=lambda c: (len(c), c))


def test_punctuality_periods_find_a_planted_shift(spark):
    rows = []
    for day in range(30):
        for i in range(20):
            due = START + timedelta(days=day, hours=i)
            late = minutes(60) if day >= 18 and i % 2 else minutes(0)
            rows.append((len(rows), "ZZ1", None, "AAA", HUB, due, due, due, due + late, "landed", START))
            rows.append((len(rows), "YY1", None, "AAA", HUB, due, due, due, due, "landed", START))
    found = punctuality.punctuality_periods(facts.hub_facts(spark.createDataFrame(rows, FLIGHTS), HUB))
    day = lambda n: (START + timedelta(days=n)).date()
    assert sorted(map(tuple, found.collect())) == [
        ("YY", 1, day(0), day(29), 600, 100.0), ("ZZ", 1, day(0), day(17), 360, 100.0), ("ZZ", 2, day(18), day(29), 240, 50.0),
    ]


def test_airport_importance_equals_a_dense_solution(spark, rows):
    extra = [(len(rows) + i, "ZZ1", None, *ends, START, *[None] * 5) for i, ends in enumerate([("AAA", "END"), ("NEW", "AAA"), ("aaa", "AAA")])]
    flights = spark.createDataFrame(rows + extra, FLIGHTS)
    routes = [(r[3], r[4]) for r in rows + extra if None not in (r[3], r[4]) and r[3] != r[4]]
    names = sorted({end for route in routes for end in route})
    flown = np.zeros((len(names), len(names)))
    for a, b in routes:
        flown[names.index(a), names.index(b)] += 1
    leaving = flown.sum(1, keepdims=True)
    chance = 0.85 * np.where(leaving > 0, flown / np.maximum(leaving, 1), 1 / len(names)) + 0.15 / len(names)
    share = np.linalg.matrix_power(chance, 500)[0]
    result = {r.airport: r for r in network.airport_importance(flights).collect()}
    assert sorted(result) == names
    for i, name in enumerate(names):
        assert result[name].importance == pytest.approx(share[i], rel=1e-6)
        assert (result[name].departures, result[name].arrivals) == (flown[i].sum(), flown[:, i].sum())
    assert network.airport_importance(flights.where("false")).collect() == []


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_carrier_directory_groups_spellings(spark):
    rng = random.Random(9)
    names = {}
    for base in ("Amber Line", "amberlines", "Northern Lights Airways", "Southern Lights Airways", "Zephyr", "Zephir", "Ltd", "Très Grande Compagnie Aérienne du Nord"):
        names[base] = base.lower()
        for _ in range(12):
            name = base
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(name))
                name = name[:at] + rng.choice(["", "x", name[at] * 2]) + name[at + 1 :]
            names[name] = None
    names |= dict.fromkeys(["AMBER  LINE", "Amber-Line Ltd.", "très grande compagnie aerienne du nord LLC", "!!", "", "Zéphyr Inc"])
    rows = [(name, rng.choice(["ZZ1", "YY2"])) for name in names for _ in range(rng.randrange(1, 6))] + [(None, "ZZ1")]
    table = spark.createDataFrame(
        [(i, code, name, "AAA", "BBB", START, *[None] * 5) for i, (name, code) in enumerate(rows)], FLIGHTS
    )
    result = network.carrier_directory(table).collect()
    spellings = Counter(name for name, _ in rows if name and any(x.isalnum() for x in name))
    assert sum(r.flights for r in result) == sum(spellings.values())
    assert {(r.airline_name, r.airline_iata): r.flights for r in result} == Counter((n, c[:2]) for n, c in rows if n in spellings)
    plain = {r.airline_name: r.name for r in spark.createDataFrame([(n,) for n in spellings], "airline_name string").select(
        "airline_name", network.plain_name("airline_name").alias("name")).collect()}
    assert plain["Amber-Line Ltd."] == plain["AMBER  LINE"] == "amber line" and plain["Zéphyr Inc"] == "zephyr"
    group = {name: {name} for name in spellings}
    for a, b in combinations(spellings, 2):
        if 10 * edits(plain[a], plain[b]) <= max(len(plain[a]), len(plain[b])) and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    want = {name: min(group[name], key=lambda n: (-spellings[n], n.encode())) for name in spellings}
    assert {r.airline_name: r.carrier_name for r in result} == want
