"""Small hand-worked inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.operators import cleaning, correlation, history, matchups, models, profiling
from tipoff.operators.correlation import grouped_correlations


def _landed(spark, rows):
    """Landed lines with every feed column as text; unspecified measures are empty."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in S.RAW_COLUMNS}
        base.update({"source_file": "f1.csv", "line_no": i + 1, "landed_at": dt.datetime(2024, 11, 1),
                     "SEASON": "2024-25", "SEASON_TYPE": "Regular Season", "TEAM_NAME": "Team",
                     "SEASON_ID": "22024", "VIDEO_AVAILABLE": "0"})
        base.update(r)
        full.append(Row(**base))
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'timestamp' if c == 'landed_at' else 'string'}"
                       for c in S.RAW_COLUMNS)
    return spark.createDataFrame(full, schema)


def _catalog(spark):
    return spark.createDataFrame(
        [("2024-25", "Regular Season", dt.date(2024, 10, 1), dt.date(2025, 4, 30), True)],
        "SEASON string, SEASON_TYPE string, first_day date, last_day date, requested boolean")


DIRTY = [
    {"GAME_ID": " 101.0 ", "GAME_DATE": "2024-10-22", "TEAM_ID": "1", "MATCHUP": "AAA vs. BBB", "WL": "W", "PTS": "110"},
    {"GAME_ID": "101", "GAME_DATE": "2024-10-22", "TEAM_ID": "2.0", "MATCHUP": "BBB @ AAA", "WL": "L", "PTS": "100"},
    {"GAME_ID": "0000000101", "GAME_DATE": "2024-10-22", "TEAM_ID": "1", "MATCHUP": "AAA vs. BBB", "WL": "W",
     "PTS": "999"},
    {"GAME_ID": "102", "GAME_DATE": "not-a-date", "TEAM_ID": "1", "MATCHUP": "AAA @ BBB", "WL": "L", "PTS": "90"},
    {"GAME_ID": "102", "GAME_DATE": "2024-10-24", "TEAM_ID": "1 ", "MATCHUP": "AAA @ BBB", "WL": "L", "PTS": "abc"},
    {"GAME_ID": "103", "GAME_DATE": "2024-10-25", "TEAM_ID": "1", "MATCHUP": "AAA @ BBB", "WL": "w", "PTS": "95"},
    {"GAME_ID": "104", "GAME_DATE": "2024-10-26", "TEAM_ID": "x", "MATCHUP": "AAA @ BBB", "WL": "W", "PTS": "95"},
    {"GAME_ID": "12345678901", "GAME_DATE": "2024-10-27T00:00:00", "TEAM_ID": "1", "MATCHUP": "AAA vs BBB",
     "WL": "W", "PTS": "120"},
]


def test_dirty_lines_are_cleaned_as_specified(spark):
    landed = _landed(spark, DIRTY)
    raw = cleaning.ingest_game_logs(landed, _catalog(spark))
    # Row 3 repeats row 1's key and arrives later; row 5 has TEAM_ID "1 " (raw text differs from "1").
    assert raw.count() == 7
    clean = {(r.GAME_ID, r.TEAM_ID): r for r in cleaning.clean_game_logs(raw).collect()}
    assert set(clean) == {("0000000101", 1), ("0000000101", 2), ("0000000102", 1), ("12345678901", 1)}
    first = clean[("0000000101", 1)]
    assert (first.HOME_GAME, first.AWAY_GAME, first.OPPONENT_ABBREVIATION, first.PTS) == (1, 0, "BBB", 110.0)
    assert clean[("0000000101", 2)].OPPONENT_ABBREVIATION == "AAA"
    assert clean[("0000000102", 1)].PTS is None
    last = clean[("12345678901", 1)]
    assert (last.HOME_GAME, last.OPPONENT_ABBREVIATION, last.GAME_DATE) == (0, None, dt.date(2024, 10, 27))
    numbers = {k: r.TEAM_GAME_NUMBER for k, r in clean.items() if k[1] == 1}
    assert numbers == {("0000000101", 1): 1, ("0000000102", 1): 2, ("12345678901", 1): 3}


def test_quarantine_accounts_for_every_dropped_row(spark):
    raw = cleaning.ingest_game_logs(_landed(spark, DIRTY), _catalog(spark))
    q = {r.line_no: r.reason for r in cleaning.quarantine_rejected_rows(raw).collect()}
    assert q == {4: "missing_GAME_DATE", 6: "bad_outcome", 7: "missing_TEAM_ID"}
    assert raw.count() == len(q) + cleaning.clean_game_logs(raw).count()


def test_ingest_is_idempotent_apart_from_the_parsed_date(spark):
    raw = cleaning.ingest_game_logs(_landed(spark, DIRTY), _catalog(spark))
    again = cleaning.ingest_game_logs(raw.withColumn("GAME_DATE", F.col("GAME_DATE").cast("string")),
                                      _catalog(spark))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, raw.collect()))


def test_later_correction_never_replaces_first_arrival(spark):
    lines = [
        {"GAME_ID": "5", "GAME_DATE": "2024-11-01", "TEAM_ID": "7", "MATCHUP": "AAA vs. BBB", "WL": "W", "PTS": "100",
         "source_file": "corrections_9.csv", "landed_at": dt.datetime(2024, 12, 1)},
        {"GAME_ID": "5", "GAME_DATE": "2024-11-01", "TEAM_ID": "7", "MATCHUP": "AAA vs. BBB", "WL": "W", "PTS": "90",
         "source_file": "a.csv", "landed_at": dt.datetime(2024, 11, 2)},
    ]
    raw = cleaning.ingest_game_logs(_landed(spark, lines), _catalog(spark))
    assert [r.PTS for r in raw.collect()] == ["90"]


# One team-season: date, WIN, PTS, then PREV_WINS, SEASON_WIN_PCT, PTS_ROLL5, WIN_PCT_ROLL5, REST_DAYS, WIN_STREAK.
WINDOW_CASE = [
    ("2024-10-01", 1, 100.0, 0, None, None, None, None, 0),
    ("2024-10-02", 1, 110.0, 1, 1.0, 100.0, 1.0, 1, 1),
    ("2024-10-05", 0, 90.0, 2, 1.0, 105.0, 1.0, 3, 2),
    ("2024-10-07", 1, None, 2, 2 / 3, 100.0, 2 / 3, 2, 0),
    ("2024-10-08", 1, 120.0, 3, 3 / 4, 100.0, 3 / 4, 1, 1),
    ("2024-10-12", 1, 130.0, 4, 4 / 5, 105.0, 4 / 5, 4, 2),
    ("2024-10-14", 0, 80.0, 5, 5 / 6, 112.5, 4 / 5, 2, 3),
    ("2024-10-15", 0, 100.0, 5, 5 / 7, 105.0, 3 / 5, 1, 0),
]


def _clean_rows(spark, cases):
    rows = []
    for i, (d, win, pts, *_rest) in enumerate(cases, start=1):
        r = {c: None for c, _ in S.CLEAN_TYPES}
        r.update({"SEASON": "2024-25", "SEASON_TYPE": "Regular Season", "GAME_ID": f"{i:010d}",
                  "GAME_DATE": dt.date.fromisoformat(d), "TEAM_ID": 1, "WIN": win, "PTS": pts,
                  "TEAM_GAME_NUMBER": i, "TEAM_NAME": "T", "HOME_GAME": 1, "AWAY_GAME": 0})
        rows.append(Row(**r))
    schema = ", ".join(f"{c} {t}" for c, t in S.CLEAN_TYPES)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("block_rows", [5, 6, 7, 1 << 16, None])
def test_window_features_match_the_worked_example(spark, block_rows):
    out = history.own_history(_clean_rows(spark, WINDOW_CASE), block_rows=block_rows)
    got = {r.TEAM_GAME_NUMBER: r for r in out.collect()}
    for n, (_, _, _, wins, pct, pts5, win5, rest, streak) in enumerate(WINDOW_CASE, start=1):
        r = got[n]
        assert r.PREV_WINS == wins and r.PREV_GAMES == n - 1
        assert (r.SEASON_WIN_PCT is None) == (pct is None)
        if pct is not None:
            assert math.isclose(r.SEASON_WIN_PCT, pct)
            assert math.isclose(r.PTS_ROLL5, pts5) and math.isclose(r.WIN_PCT_ROLL5, win5)
        assert r.REST_DAYS == rest and r.WIN_STREAK == streak


def test_games_of_one_two_and_three_teams_pair_as_k_times_k_minus_one(spark):
    rows = []
    for gid, teams in [("g1", [1]), ("g2", [1, 2]), ("g3", [1, 2, 3])]:
        for t in teams:
            rows.append(("2024-25", gid, t, 1, f"team{t}"))
    rows.append(("2023-24", "g2", 9, 0, "other season"))
    df = spark.createDataFrame(rows, "SEASON string, GAME_ID string, TEAM_ID bigint, HOME_GAME tinyint, TEAM_NAME string")
    counts = {r.GAME_ID: r["count"] for r in matchups.opponent_pairs(df).groupBy("GAME_ID").count().collect()}
    assert counts == {"g2": 2, "g3": 6}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]] + [(None,)], "PTS double")
    r = profiling.describe_measures(df, ["PTS"]).first()
    assert (r["count"], r.q25, r.q50, r.q75) == (4, 1.75, 2.5, 3.25)


def test_correlation_skips_incomplete_rows_and_constants(spark):
    df = spark.createDataFrame([("s", 1.0, 1.0, 5.0), ("s", None, 2.0, 5.0), ("s", 4.0, 3.0, 5.0),
                                ("s", 2.0, 7.0, 5.0)], "SEASON string, a double, b double, c double")
    got = {(r.col_a, r.col_b): r for r in grouped_correlations(df, ["SEASON"], [("a", "b"), ("a", "c")]).collect()}
    assert got[("a", "b")].n == 3 and math.isclose(got[("a", "b")].r, 1 / 7)
    assert got[("a", "c")].r is None


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(float(x),) for x in range(11)], "PTS double")
    counts = [r["count"] for r in profiling.measure_histogram(df).orderBy("bin").collect()]
    assert counts == [1] * 9 + [2]


def _scores(spark, pos, neg):
    rows = [("m", float(p), 1, int(p > 0.5)) for p in pos] + [("m", float(p), 0, int(p > 0.5)) for p in neg]
    return spark.createDataFrame(rows, "model_name string, prob_win double, label int, prediction int")


def test_constant_columns_are_constant_however_the_rows_are_split(spark):
    rows = spark.range(343).repartition(7).selectExpr(
        "'s' AS SEASON", "id AS TEAM_ID", "1.1D AS flat", "CAST(id AS DOUBLE) AS rising", "CAST(id * id % 7 AS DOUBLE) AS W_PCT")
    found = correlation.pair_correlation(rows, measures=["flat", "rising"]).collect()
    assert {r.measure: r.r is None for r in found} == {"flat": True, "rising": False}
    assert correlation.trend_outliers(rows, measures=["flat"]).count() == 0
    features = rows.selectExpr("array(flat, rising, W_PCT) AS features")
    constants = models.scaling_constants(features, ["flat", "rising", "W_PCT"]).collect()
    assert [r["scale"] == 1.0 for r in constants] == [True, False, False]
    inflation = {r.feature: r.vif for r in correlation.variance_inflation(features, ["flat", "rising", "W_PCT"]).collect()}
    assert inflation["flat"] is None and 1 <= inflation["rising"] < 1.1 and 1 <= inflation["W_PCT"] < 1.1
