"""Runs that land late, odd ticker names, run order, and faults in landed files.

All prices, tickers and file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from barlake.plans import replay
from barlake.queries import combined, files, models, quality, store
from barlake.sources.lake import read_lake
from small_lake import STOOQ_HEADER, YAHOO_HEADER, file_rows, stooq_history, write_lake

DAYS = ["2024-01-02", "2024-01-03", "2024-01-04"]


def yahoo_history(days, base):
    return [YAHOO_HEADER] + [f"{d},{base + i},{base + i + 2},{base + i - 1},{base + i + 1},{base + i + 1},100" for i, d in enumerate(days)]


def lake_of(spark, run_rows, drop_last_line=False):
    """A lake of (run id, provider, start, {file: lines}); watchlists are the files' symbols."""
    listing, stooq, yahoo, table, tickers = [], [], [], [], []
    for run_id, provider, started, content in run_rows:
        found, lines = file_rows(run_id, provider, started, content)
        listing += found
        (stooq if provider == "stooq" else yahoo).extend(lines[:-1] if drop_last_line else lines)
        table.append((run_id, provider, started, dt.date(2021, 1, 1), dt.date(2024, 12, 31)))
        tickers += [(run_id, i + 1, name.removesuffix(".csv")) for i, name in enumerate(content)]
    return write_lake(spark, table, tickers, [("VOO", "^SPX")], listing, stooq, yahoo)


RUNS = [
    (1, "stooq", dt.datetime(2024, 1, 5, 9), {"QQQ.csv": stooq_history(DAYS, 10.0), "SCHD.csv": stooq_history(DAYS, 20.0)}),
    (2, "yahoo", dt.datetime(2024, 2, 5, 9), {"QQQ.csv": yahoo_history(DAYS, 30.0)}),
    (3, "stooq", dt.datetime(2024, 5, 5, 9), {"QQQ.csv": stooq_history(DAYS[:2], 40.0)}),
    (4, "yahoo", dt.datetime(2024, 8, 5, 9), {"QQQ.csv": yahoo_history(DAYS[:1], 50.0)}),
    # Started before run 3, in a quarter that has been replayed before it lands.
    (5, "stooq", dt.datetime(2024, 2, 9, 9), {"QQQ.csv": stooq_history(DAYS, 60.0), "SCHD.csv": stooq_history(DAYS[:1], 70.0)}),
]


def rows(df):
    return sorted(map(str, df.collect()))


def test_run_order_does_not_depend_on_the_session_time_zone(spark):
    # New York's clocks go from 02:00 to 03:00 on this day.
    early, late = dt.datetime(2021, 3, 14, 2, 40), dt.datetime(2021, 3, 14, 3, 10)
    day = ["2021-03-12"]
    lake = lake_of(spark, [(9, "stooq", early, {"A.csv": stooq_history(day, 1.0)}), (2, "stooq", late, {"A.csv": stooq_history(day, 5.0)})])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [r["run_id"] for r in store.latest_close_per_ticker(spark, lake).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_truncated_file_and_stopped_series_are_found(spark):
    lake = lake_of(spark, [(1, "stooq", dt.datetime(2024, 6, 1), {"A.csv": stooq_history(DAYS, 1.0)})], drop_last_line=True)
    (found,) = files.landing_size_check(spark, lake).collect()
    assert found["size_bytes"] - found["stored_bytes"] == len(f"{DAYS[0]},1.0,3.0,0.0,2.0,1000") + 1
    assert [r["ticker"] for r in quality.stale_series(spark, lake).collect()] == ["A"]


def test_gaps_are_filled_with_scaled_bars_of_the_nearest_common_date(spark):
    yahoo = [YAHOO_HEADER, "2024-01-03,20,20,20,20,20,7"]
    started = dt.datetime(2024, 2, 5)
    lake = lake_of(spark, [(1, "stooq", started, {"A.csv": stooq_history(DAYS, 9.0), "B.csv": stooq_history(DAYS, 9.0)}),
                           (2, "yahoo", started, {"A.csv": yahoo})])
    found = [(str(r["date"]), r["source"], r["close"]) for r in combined.provider_gap_fill(spark, lake).orderBy("date").collect()]
    # Stooq closes at 10, 11 and 12.
    assert found == [(DAYS[0], "stooq", 10 * (20 / 11)), (DAYS[1], "yahoo", 20.0), (DAYS[2], "stooq", 12 * (20 / 11))]


def test_every_bar_gets_one_anomaly_score(spark):
    days = [f"2024-01-{day:02d}" for day in range(1, 29)]
    odd = stooq_history(days, 100.0)
    odd[5] = odd[5].rsplit(",", 1)[0] + ",900000000"
    lake = lake_of(spark, [(1, "stooq", dt.datetime(2024, 2, 5), {"A.csv": odd, "B.csv": stooq_history(days, 50.0)})])
    scores = models.bar_anomaly_scores(spark, lake).collect()
    assert len(scores) == len({(r["symbol"], r["line_no"]) for r in scores}) == 2 * len(days)
    worst = max(scores, key=lambda r: r["score"])
    assert (worst["symbol"], worst["line_no"], worst["main_feature"]) == ("A", 6, "log_volume")


def test_a_split_that_one_provider_misses_is_found(spark):
    """Yahoo adjusts QQQ for a 2:1 split on the third day, Stooq does not; SCHD falls by half in both."""
    closes, adjusted = [100.0, 102.0, 51.0], [50.0, 51.0, 51.0]
    raw = [f"{d},{c},{c},{c},{c},100" for d, c in zip(DAYS, closes)]
    split = [f"{d},{c},{c},{c},{c},{a},100" for d, c, a in zip(DAYS, closes, adjusted)]
    fall = [f"{d},{c},{c},{c},{c},{c},100" for d, c in zip(DAYS, closes)]
    lake = lake_of(spark, [
        (1, "stooq", dt.datetime(2024, 1, 5, 9), {"QQQ.csv": [STOOQ_HEADER, *raw], "SCHD.csv": [STOOQ_HEADER, *raw]}),
        (2, "yahoo", dt.datetime(2024, 1, 6, 9), {"QQQ.csv": [YAHOO_HEADER, *split], "SCHD.csv": [YAHOO_HEADER, *fall]}),
    ])
    found = [tuple(row) for row in combined.split_consistency_check(spark, lake).collect()]
    assert found == [("QQQ", "QQQ", dt.date(2024, 1, 4), "yahoo", 0.5, 1.0)]


def test_staging_a_replay_reads_each_line_once(spark, tmp_path):
    lake = read_lake(spark, lake_of(spark, RUNS))
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    tables = {name: getattr(lake, name) for name in ("stooq_lines", "yahoo_lines")}
    watched = lake.with_tables(**{name: lines.mapInPandas(counted, lines.schema) for name, lines in tables.items()})
    replay.stage(watched, str(tmp_path), "quarter")
    assert n_read.value == sum(lines.count() for lines in tables.values())
