"""Trailing seven-day means over a daily table with missing days."""

import datetime as dt

from vitals.plans.insights import rolling_week


def test_window_covers_calendar_days_not_rows(spark):
    start = dt.date(2025, 1, 1)
    # days 0-2, then a gap, then days 8, 9 and 15; day 9 has no resting rate
    offsets = [0, 1, 2, 8, 9, 15]
    rows = [(1, start + dt.timedelta(days=o), 1000 * (o + 1), 7.0 + o / 10, None if o == 9 else 60 + o)
            for o in offsets]
    rows.append((1, None, 5, 1.0, 50))  # a row without a date is left out
    rows.append((2, start, 10, 8.0, 55))
    daily = spark.createDataFrame(rows, "subject_id long, date date, steps long, sleep_hours double, "
                                        "resting_heart_rate long")
    got = {(r.subject_id, r.date): r for r in rolling_week(daily).collect()}
    assert len(got) == len(offsets) + 1

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    for subject, day, steps, sleep, resting in rows:
        if day is None:
            continue
        inside = [r for r in rows if r[0] == subject and r[1] is not None and 0 <= (day - r[1]).days <= 6]
        r = got[(subject, day)]
        assert r.days_in_window == len(inside)
        assert r.steps_avg == mean([x[2] for x in inside])
        assert abs(r.sleep_hours_avg - mean([x[3] for x in inside])) < 1e-9
        assert r.resting_heart_rate_avg == mean([x[4] for x in inside])
