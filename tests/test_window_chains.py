"""Daily window chains on made-up times that sit on and next to the edges."""

import datetime as dt

from ledgerflow.operators.audits import run_sequence, window_coverage
from ledgerflow.sources.schemas import SWITCH_TXNS

FIRST = dt.datetime(2024, 1, 2, 12, 0, 0)
LAST = dt.datetime(2024, 1, 8, 12, 0, 0)
US = dt.timedelta(microseconds=1)
DAY = dt.timedelta(days=1)


def txns(spark, times):
    # Made-up transactions: only id and initiated are filled.
    rows = []
    for i, t in enumerate(times):
        row = {f.name: None for f in SWITCH_TXNS.fields}
        row.update(id=i + 1, initiated=t)
        rows.append(tuple(row[f.name] for f in SWITCH_TXNS.fields))
    return spark.createDataFrame(rows + rows[:2], SWITCH_TXNS)  # two copies


def run_times():
    """The as_of of each daily run, first to last."""
    return [FIRST + k * DAY for k in range((LAST - FIRST).days + 1)]


TIMES = [FIRST, FIRST - 30 * DAY, FIRST - 30 * DAY - US, FIRST + US, FIRST + DAY, FIRST + DAY - US,
         LAST, LAST + US, FIRST + 3 * DAY + dt.timedelta(hours=5), None, dt.datetime(1970, 1, 1)]


def test_coverage_matches_brute_force(spark):
    runs = run_times()
    wins = [(runs[0] - 30 * DAY, runs[0])] + [(a - DAY, a) for a in runs[1:]]
    want = {}
    for t in TIMES:
        n = 0 if t is None else sum(1 for s, e in wins if s <= t <= e)
        want[n] = want.get(n, 0) + 1
    got = {r.times_loaded: r.rows for r in window_coverage(txns(spark, TIMES), FIRST, LAST).collect()}
    assert got == want


def test_run_sequence_matches_brute_force(spark):
    for times in (TIMES, [LAST - US], [FIRST + 3 * DAY]):
        got = [(r.as_of, r.window_start, r.rows_loaded, r.cumulative_rows)
               for r in run_sequence(txns(spark, times), FIRST, LAST).orderBy("as_of").collect()]
        want, total = [], 0
        for a in run_times():
            start = a - 30 * DAY if total == 0 else a - DAY
            n = sum(1 for t in times if t is not None and start <= t <= a)
            total += n
            want.append((a, start, n, total))
        assert got == want


def test_late_transactions_threshold(spark):
    from ledgerflow.operators.audits import late_transactions

    base = dt.datetime(2024, 1, 10, 0, 0, 0)
    # id order is arrival order; made-up initiated times.
    times = [base, base + 5 * DAY, base + 4 * DAY, base + 4 * DAY - dt.timedelta(seconds=1),
             None, base + 3 * DAY + dt.timedelta(milliseconds=500), base + 6 * DAY]
    got = {r.id: r.lateness_seconds for r in late_transactions(txns(spark, times)).collect()}
    # id 3 is exactly one day behind (not late); id 4 one second more; id 6
    # two days minus half a second, rounded down.
    assert got == {4: 86_401, 6: 2 * 86_400 - 1}
