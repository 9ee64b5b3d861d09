import datetime as dt
import random

from railstats.plans.incidents import missed_connections

DAY = dt.date(2025, 7, 1)
COLUMNS = ("service_date date, run_id long, leg_seq int, leg_type string, from_station string, to_station string, "
           "planned int, actual int")


def run(number, stops, start, late):
    """Legs of a made-up train that takes 10 minutes between stops and waits 2 at each."""
    legs, at = [(DAY, number, 1, "origin", stops[0], stops[0], start, start + late)], start
    for i, (a, b) in enumerate(zip(stops, stops[1:]), 1):
        kind = "final_segment" if i == len(stops) - 1 else "segment"
        legs.append((DAY, number, 2 * i, kind, a, b, at + 10, at + 10 + late if number is None or number % 7 else None))
        at += 12
        if kind == "segment":
            legs.append((DAY, number, 2 * i + 1, "dwell", b, b, at, at + late))
    return legs


def expected(legs):
    """Every arrival beside every departure."""
    following = {(leg[1], leg[2]): leg[5] for leg in legs}
    leaving = [(leg[6], leg[1] is None, leg[1] or 0, leg[2], leg[4], following[leg[1], leg[2] + 1], leg[7])
               for leg in legs if leg[3] in ("origin", "dwell")]
    found = {}
    for _, number, _, kind, origin, station, due, arrived in legs:
        if kind not in ("segment", "final_segment") or arrived is None:
            continue
        for onward in {d[5] for d in leaving if d[4] == station} - {origin}:
            best = min((d for d in leaving if d[4:6] == (station, onward) and due + 5 <= d[0] <= due + 60
                        and d[1:3] != (number is None, number or 0)), default=None)
            if best and best[6] is not None:
                connections, missed = found.get(station, (0, 0))
                found[station] = connections + 1, missed + (best[6] < arrived)
    return found


def test_missed_connections_equal_all_pairs_and_store_none(spark):
    draw = random.Random(3)
    # ring trains meet their own later departure, which is no transfer
    legs = [leg for number in [None, *range(40)]
            for leg in run(number, draw.choice(["ABCAB", "CBDE", "EDBA", "ABDBCB", "BCAE"]), draw.randrange(300, 600), draw.choice([0, 0, 4, 25]))]
    result = missed_connections(spark.createDataFrame(legs, COLUMNS))
    assert {r["station"]: (r["connections"], r["missed"]) for r in result.collect()} == expected(legs)
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
