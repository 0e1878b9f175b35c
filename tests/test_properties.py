"""Laws the jobs keep whatever the data: no leakage, layout independence, symmetry."""

from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.operators import cleaning, history, matchups
from tipoff.plans import gamelog
from tipoff.testing.compare import diff_rows

from tests.conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_result_never_changes_features_of_its_own_or_earlier_games(spark):
    clean = gamelog.clean_log(spark, data_dir("sf0.001"))
    team, season = clean.select("TEAM_ID", "SEASON").where(F.col("TEAM_GAME_NUMBER") == 10).first()
    mine = (F.col("TEAM_ID") == team) & (F.col("SEASON") == season)
    changed = clean.withColumns({
        "WIN": F.when(mine & (F.col("TEAM_GAME_NUMBER") == 6), 1 - F.col("WIN")).otherwise(F.col("WIN")),
        "PTS": F.when(mine & (F.col("TEAM_GAME_NUMBER") == 6), F.lit(999.0)).otherwise(F.col("PTS")),
    })
    cols = ["TEAM_GAME_NUMBER", *history.HISTORY_COLUMNS]
    upto = mine & (F.col("TEAM_GAME_NUMBER") <= 6)
    before = history.own_history(clean).where(upto).select(*cols)
    after = history.own_history(changed).where(upto).select(*cols)
    assert not diff_rows(_rows(after), _rows(before))
    later = mine & (F.col("TEAM_GAME_NUMBER") == 7)
    assert _rows(history.own_history(changed).where(later).select("PREV_PTS")) == [(999.0,)]


def test_blocked_windows_equal_whole_team_season_windows(spark):
    clean = gamelog.clean_log(spark, data_dir("sf0.001"))
    small = history.own_history(clean, block_rows=5)
    whole = history.own_history(clean, block_rows=1 << 30)
    assert not diff_rows(_rows(small), _rows(whole))


def test_cleaning_does_not_depend_on_partitioning(spark):
    raw = gamelog.raw_log(spark, data_dir("odd"))
    one = cleaning.clean_game_logs(raw.coalesce(1))
    many = cleaning.clean_game_logs(raw.repartition(13))
    assert not diff_rows(_rows(one), _rows(many))


def test_differences_negate_between_the_two_sides(spark):
    m = gamelog.matchup_features(spark, data_dir("sf0.001"))
    two = m.groupBy("SEASON", "GAME_ID").count().where(F.col("count") == 2).drop("count")
    sides = m.join(two, ["SEASON", "GAME_ID"]).select("SEASON", "GAME_ID", "TEAM_ID", "OPPONENT_TEAM_ID",
                                                       "PTS_ROLL5_DIFF", "REST_DAYS_DIFF")
    other = sides.select("SEASON", "GAME_ID", F.col("TEAM_ID").alias("OPPONENT_TEAM_ID"),
                         F.col("PTS_ROLL5_DIFF").alias("o_pts"), F.col("REST_DAYS_DIFF").alias("o_rest"))
    joined = sides.join(other, ["SEASON", "GAME_ID", "OPPONENT_TEAM_ID"])
    bad = joined.where((F.abs(F.col("PTS_ROLL5_DIFF") + F.col("o_pts")) > 1e-9)
                       | (F.col("REST_DAYS_DIFF") != -F.col("o_rest")))
    assert joined.count() > 0 and bad.count() == 0


def test_head_to_head_swaps_between_teams_of_two_sided_games(spark):
    clean = gamelog.clean_log(spark, data_dir("sf0.001"))
    h = matchups.head_to_head_records(clean)
    mirror = h.select("SEASON", F.col("OPPONENT_TEAM_ID").alias("TEAM_ID"), F.col("TEAM_ID").alias("OPPONENT_TEAM_ID"),
                      F.col("games").alias("g"), F.col("losses").alias("w"), F.col("wins").alias("l"))
    both = h.join(mirror, ["SEASON", "TEAM_ID", "OPPONENT_TEAM_ID"])
    assert both.count() == h.count()
    assert both.where(F.col("games") != F.col("g")).count() == 0


def test_approximate_quartiles_are_within_one_percent_of_rank(spark):
    from tipoff.operators import profiling
    from tipoff import schema as S

    clean = gamelog.clean_log(spark, data_dir("sf0.01")).cache()
    approx = {r.measure: r for r in profiling.approx_measure_quantiles(clean).collect()}
    for m in S.MEASURES:
        values = sorted(r[0] for r in clean.select(m).where(F.col(m).isNotNull()).collect())
        n = len(values)
        assert approx[m]["count"] == n
        for p, q in ((0.25, approx[m].q25), (0.5, approx[m].q50), (0.75, approx[m].q75)):
            assert q in values
            below = sum(v < q for v in values)
            upto = sum(v <= q for v in values)
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n


def _small_tables(spark, folder):
    """Made-up landed lines: two teams meet 12 times, with copies, a second spelling of an id and lines without a game."""
    lines = spark.range(24).selectExpr(
        "'f.csv' AS source_file", "id AS line_no", "timestamp'2024-11-01' AS landed_at", "string(id div 2) AS GAME_ID",
        "string(1 + id % 2) AS TEAM_ID", "'Team' AS TEAM_NAME", "string(date_add(date'2024-11-01', int(id div 4))) AS GAME_DATE",
        "if(id % 2 = 0, 'AAA vs. BBB', 'BBB @ AAA') AS MATCHUP", "if(id % 3 = id % 2, 'W', 'L') AS WL", "string(90 + id) AS PTS",
        "'2024-25' AS SEASON", "'Regular Season' AS SEASON_TYPE")
    later = lines.withColumns({"line_no": F.col("line_no") + 100, "PTS": F.lit("1")})
    lines = lines.union(later).union(later.withColumns({"line_no": F.col("line_no") + 100, "TEAM_ID": F.concat("TEAM_ID", F.lit(".0"))}))
    lines = lines.union(later.withColumns({"line_no": F.col("line_no") + 200, "GAME_ID": F.lit(None).cast("string")}))
    missing = [c for c in S.RAW_COLUMNS if c not in lines.columns]
    lines.withColumns({c: F.lit("7") for c in missing}).select(*S.RAW_COLUMNS).write.parquet(f"{folder}/team_game_log.parquet")
    spark.sql("SELECT '2024-25' AS SEASON, 'Regular Season' AS SEASON_TYPE, true AS requested").write.parquet(f"{folder}/season_catalog.parquet")
    return str(folder)


def test_modelling_table_moves_each_line_three_times(spark, tmp_path):
    table = gamelog.matchup_table(spark, _small_tables(spark, tmp_path))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 + 1  # one is the catalogue's
    assert {f.split("/")[-2] for f in table.inputFiles()} == {"team_game_log.parquet", "season_catalog.parquet"}


def test_large_groups_give_the_same_tables(spark, tmp_path, monkeypatch):
    tables = _small_tables(spark, tmp_path)
    reports = [gamelog.clean_log, gamelog.clean_game_logs, gamelog.own_history_features, gamelog.matchup_features]
    together = [_rows(report(spark, tables)) for report in reports]
    assert [len(rows) for rows in together] == [24] * 4
    landed = gamelog.landed_log(spark, tables)
    assert cleaning.groups_fit_tasks(landed) and not cleaning.groups_fit_tasks(landed, limit=11)
    monkeypatch.setattr(cleaning, "groups_fit_tasks", lambda lines: False)
    for games_fit in (False, True):
        monkeypatch.setattr(cleaning, "games_fit_tasks", lambda lines: games_fit)
        for report, rows in zip(reports, together):
            assert not diff_rows(_rows(report(spark, tables)), rows)


def test_large_team_seasons_leave_games_together(spark, tmp_path):
    tables = _small_tables(spark, tmp_path)
    lines, catalog = cleaning.keyed_lines(gamelog.landed_log(spark, tables)), gamelog.season_catalog(spark, tables)
    assert not cleaning.groups_fit_tasks(lines, limit=11) and cleaning.games_fit_tasks(lines, limit=11) and not cleaning.games_fit_tasks(lines, limit=1)
    plan = cleaning.clean_keyed_lines(lines, catalog, False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 + 1  # one is the catalogue's
