"""The same reports written as plain SQL for DuckDB, used as an independent check.

Each constant is a complete query over views named like the tables
(``team_game_log``, ``season_catalog``, ``team_season_totals``, ``teams``,
``model_scores``).  They restate what each report returns in the most direct
form — whole-table windows and self-joins — with none of the partitioning
choices of the Spark jobs, so agreement between the two is meaningful.
"""

from __future__ import annotations

from tipoff import schema as S

# Text patterns shared with the Spark parsers: an integer with an optional zero
# fraction, a plain decimal number, and an ISO date with an optional time part.
INTEGER_TEXT = r"[+-]?[0-9]+(\.0+)?"
NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_TEXT = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                 r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?")
OPPONENT_PATTERN = r"(?:vs\.|@)\s+([A-Z]{3})"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _norm_id(c: str) -> str:
    g = f"regexp_replace(regexp_replace({c}, '\\s', '', 'g'), '\\.0$', '')"
    return f"(CASE WHEN length({g}) >= 10 THEN {g} ELSE lpad({g}, 10, '0') END)"


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '{ISO_DATE_TEXT}') "
            f"THEN CAST(try_strptime(substr(CAST({c} AS VARCHAR), 1, 10), '%Y-%m-%d') AS DATE) END)")


def _int_id(c: str) -> str:
    s = _strip(c)
    return (f"(CASE WHEN regexp_full_match({s}, '{INTEGER_TEXT}') "
            f"THEN TRY_CAST(regexp_replace({s}, '\\.0+$', '') AS BIGINT) END)")


def _measure(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END)"


_RAW_PASS = ", ".join(c for c in S.RAW_COLUMNS if c not in ("GAME_ID", "GAME_DATE"))

# The raw game log: requested seasons, normalised ids, first arrival per key, parsed dates.
RAW_LOG_CTE = f"""
requested_lines AS (
    SELECT l.* FROM team_game_log l
    WHERE EXISTS (SELECT 1 FROM season_catalog c
                  WHERE c.requested AND c.SEASON = l.SEASON AND c.SEASON_TYPE = l.SEASON_TYPE)
),
normalised AS (
    SELECT * EXCLUDE (GAME_ID), {_norm_id('GAME_ID')} AS GAME_ID FROM requested_lines
),
raw_log AS (
    SELECT {_RAW_PASS.replace('TEAM_NAME,', 'TEAM_NAME, GAME_ID, ' + _date('GAME_DATE') + ' AS GAME_DATE,')}
    FROM (SELECT *, row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, GAME_ID, TEAM_ID
                                       ORDER BY landed_at, source_file, line_no) AS rn
          FROM normalised)
    WHERE rn = 1
)"""

_MEASURES_PARSED = ",\n        ".join(f"{_measure(m)} AS {m}" for m in S.MEASURES)
_CLEAN_SELECT = ", ".join(f"CAST({c} AS {t.upper() if t != 'string' else 'VARCHAR'}) AS {c}"
                          for c, t in S.CLEAN_TYPES)

# The clean log: typed, derived, filtered, deduplicated and numbered.
CLEAN_LOG_CTE = RAW_LOG_CTE + f""",
parsed AS (
    SELECT source_file, line_no, landed_at, SEASON, SEASON_TYPE, SEASON_ID, GAME_ID,
        {_date('GAME_DATE')} AS GAME_DATE, {_int_id('TEAM_ID')} AS TEAM_ID, TEAM_ABBREVIATION, TEAM_NAME,
        MATCHUP, WL, {_MEASURES_PARSED},
        VIDEO_AVAILABLE,
        CASE WHEN WL = 'W' THEN 1 WHEN WL = 'L' THEN 0 END AS WIN,
        CASE WHEN contains(MATCHUP, 'vs.') THEN 1 ELSE 0 END AS HOME_GAME,
        1 - (CASE WHEN contains(MATCHUP, 'vs.') THEN 1 ELSE 0 END) AS AWAY_GAME,
        NULLIF(regexp_extract(MATCHUP, '{OPPONENT_PATTERN}', 1), '') AS OPPONENT_ABBREVIATION
    FROM raw_log
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, GAME_ID, TEAM_ID
                                     ORDER BY landed_at, source_file, line_no) AS rn
        FROM parsed
        WHERE SEASON IS NOT NULL AND GAME_ID IS NOT NULL AND GAME_DATE IS NOT NULL AND TEAM_ID IS NOT NULL
          AND TEAM_NAME IS NOT NULL AND MATCHUP IS NOT NULL AND WL IS NOT NULL AND WIN IS NOT NULL)
    WHERE rn = 1
),
clean_log AS (
    SELECT {_CLEAN_SELECT} FROM (
        SELECT * EXCLUDE (rn), row_number() OVER (PARTITION BY SEASON, TEAM_ID
                                                  ORDER BY GAME_DATE, GAME_ID, SEASON_TYPE) AS TEAM_GAME_NUMBER
        FROM kept)
)"""

_ROLL = ",\n        ".join(
    f"avg({m}) OVER (PARTITION BY SEASON, TEAM_ID ORDER BY TEAM_GAME_NUMBER "
    f"ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS {m}_ROLL5" for m in S.ROLLING_MEASURES)

# Own pre-game history per clean row, with whole-team-season windows.
HISTORY_CTE = CLEAN_LOG_CTE + f""",
history AS (
    SELECT *,
        CAST(PREV_WINS AS DOUBLE) / NULLIF(PREV_GAMES, 0) AS SEASON_WIN_PCT
    FROM (
    SELECT *,
        CAST(lag(WIN) OVER ts AS BIGINT) AS PREV_WIN,
        CAST(lag(PTS) OVER ts AS DOUBLE) AS PREV_PTS,
        CAST(coalesce(sum(WIN) OVER (ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS PREV_WINS,
        CAST(TEAM_GAME_NUMBER - 1 AS BIGINT) AS PREV_GAMES,
        {_ROLL},
        avg(WIN) OVER (ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS WIN_PCT_ROLL5,
        CAST(date_diff('day', lag(GAME_DATE) OVER ts, GAME_DATE) AS INTEGER) AS REST_DAYS,
        CAST(TEAM_GAME_NUMBER - 1 - coalesce(max(CASE WHEN WIN = 0 THEN TEAM_GAME_NUMBER END)
             OVER (ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS WIN_STREAK
    FROM clean_log
    WINDOW ts AS (PARTITION BY SEASON, TEAM_ID ORDER BY TEAM_GAME_NUMBER))
)"""

_OPP_COLS = ",\n        ".join(f"o.{c} AS OPP_{c}" for c in S.OPPONENT_FEATURES)
_DIFF_COLS = ",\n        ".join(f"h.{c} - o.{c} AS {c}_DIFF" for c in S.DIFFERENCE_BASES)

# The modelling table: own history joined to each other team of the game.
MATCHUP_CTE = HISTORY_CTE + f""",
matchups AS (
    SELECT h.*, o.TEAM_ID AS OPPONENT_TEAM_ID, o.TEAM_NAME AS OPPONENT_TEAM_NAME,
        {_OPP_COLS},
        {_DIFF_COLS}
    FROM history h JOIN history o ON h.SEASON = o.SEASON AND h.GAME_ID = o.GAME_ID AND h.TEAM_ID <> o.TEAM_ID
)"""

_FEATURE_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in S.FEATURES) + "]"
_FEATURES_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in S.FEATURES)

FEATURE_MATRIX_CTE = MATCHUP_CTE + f""",
feature_matrix AS (
    SELECT SEASON, GAME_ID, TEAM_ID, OPPONENT_TEAM_ID,
        CASE WHEN SEASON = '{S.HOLDOUT_SEASON}' THEN 'test' ELSE 'train' END AS split,
        {_FEATURE_ARRAY} AS features, CAST(WIN AS DOUBLE) AS label
    FROM matchups WHERE {_FEATURES_PRESENT}
)"""

# The newest season-totals snapshot per team-season.
CURRENT_TOTALS_CTE = """
current_totals AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SEASON, TEAM_ID ORDER BY pulled_at DESC) AS rn
        FROM team_season_totals)
    WHERE rn = 1
)"""

# Latest settled score per (model, season, game, team) with label and prediction.
SETTLED_SCORES_CTE = """
latest_scores AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, SEASON, GAME_ID, TEAM_ID
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores)
    WHERE rn = 1
),
settled AS (
    SELECT model_name, prob_win, CASE WHEN outcome = 'W' THEN 1 ELSE 0 END AS label,
           CASE WHEN prob_win > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM latest_scores WHERE prob_win IS NOT NULL AND outcome IN ('W', 'L')
),
confusion AS (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
    FROM settled GROUP BY model_name
),
metrics AS (
    SELECT model_name, n,
        coalesce((tp + tn) / NULLIF(n, 0), 0.0) AS accuracy,
        coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS precision,
        coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS recall,
        coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1
    FROM confusion
),
auc_counts AS (
    SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
    FROM settled GROUP BY model_name
),
auc_pairs AS (
    SELECT p.model_name,
        sum(CASE WHEN p.prob_win > q.prob_win THEN 1.0 WHEN p.prob_win = q.prob_win THEN 0.5 ELSE 0.0 END) AS wins
    FROM settled p JOIN settled q ON p.model_name = q.model_name AND p.label = 1 AND q.label = 0
    GROUP BY p.model_name
),
auc AS (
    SELECT c.model_name, c.n_pos, c.n_neg, CAST(w.wins AS DOUBLE) / NULLIF(c.n_pos * c.n_neg, 0) AS roc_auc
    FROM auc_counts c LEFT JOIN auc_pairs w USING (model_name)
),
comparison AS (
    SELECT m.*, a.roc_auc FROM metrics m LEFT JOIN auc a USING (model_name)
)"""

_LANDED_COLUMNS = ["source_file", "line_no", "landed_at", *S.RAW_COLUMNS[3:]]

SQL: dict[str, str] = {}

SQL["ingest_game_logs"] = f"WITH {RAW_LOG_CTE} SELECT * FROM raw_log"
SQL["clean_game_logs"] = f"WITH {CLEAN_LOG_CTE} SELECT * FROM clean_log"
# Written as CSV and read back, the clean log must come back unchanged.
SQL["export_clean_csv"] = SQL["clean_game_logs"]

SQL["quarantine_rejected_rows"] = f"""WITH {RAW_LOG_CTE},
p AS (
    SELECT source_file, line_no, landed_at, SEASON, SEASON_TYPE, GAME_ID,
        CASE WHEN SEASON IS NULL THEN 'missing_SEASON'
             WHEN GAME_ID IS NULL THEN 'missing_GAME_ID'
             WHEN {_date('GAME_DATE')} IS NULL THEN 'missing_GAME_DATE'
             WHEN {_int_id('TEAM_ID')} IS NULL THEN 'missing_TEAM_ID'
             WHEN TEAM_NAME IS NULL THEN 'missing_TEAM_NAME'
             WHEN MATCHUP IS NULL THEN 'missing_MATCHUP'
             WHEN WL IS NULL THEN 'missing_WL'
             WHEN WL NOT IN ('W', 'L') THEN 'bad_outcome' END AS reason,
        {_int_id('TEAM_ID')} AS team
    FROM raw_log
)
SELECT source_file, line_no, reason FROM p WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line_no, 'duplicate' FROM (
    SELECT *, row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, GAME_ID, team
                                 ORDER BY landed_at, source_file, line_no) AS rn
    FROM p WHERE reason IS NULL)
WHERE rn > 1"""

SQL["own_history_features"] = f"""WITH {HISTORY_CTE}
SELECT SEASON, GAME_ID, TEAM_ID, GAME_DATE, TEAM_GAME_NUMBER, PREV_WIN, PREV_PTS, PREV_WINS, PREV_GAMES,
    SEASON_WIN_PCT, {", ".join(S.ROLLING_COLUMNS)}, REST_DAYS, WIN_STREAK
FROM history"""

SQL["opponent_pairs"] = f"""WITH {CLEAN_LOG_CTE}
SELECT a.SEASON, a.GAME_ID, a.TEAM_ID, b.TEAM_ID AS OPPONENT_TEAM_ID, b.TEAM_NAME AS OPPONENT_TEAM_NAME, a.HOME_GAME
FROM clean_log a JOIN clean_log b ON a.SEASON = b.SEASON AND a.GAME_ID = b.GAME_ID AND a.TEAM_ID <> b.TEAM_ID"""

SQL["head_to_head_records"] = f"""WITH {CLEAN_LOG_CTE}
SELECT a.SEASON, a.TEAM_ID, b.TEAM_ID AS OPPONENT_TEAM_ID, count(*) AS games,
    count(*) FILTER (WHERE a.WIN = 1) AS wins, count(*) FILTER (WHERE a.WIN = 0) AS losses,
    sum(a.PTS) AS points_for, sum(b.PTS) AS points_against
FROM clean_log a JOIN clean_log b ON a.SEASON = b.SEASON AND a.GAME_ID = b.GAME_ID AND a.TEAM_ID <> b.TEAM_ID
GROUP BY a.SEASON, a.TEAM_ID, b.TEAM_ID"""

SQL["home_court_advantage"] = f"""WITH {CLEAN_LOG_CTE}
SELECT SEASON, count(*) AS home_games, count(*) FILTER (WHERE WIN = 1) AS home_wins,
    CAST(count(*) FILTER (WHERE WIN = 1) AS DOUBLE) / NULLIF(count(*), 0) AS home_win_rate
FROM clean_log WHERE HOME_GAME = 1 GROUP BY SEASON"""

SQL["rest_advantage_win_rates"] = f"""WITH {MATCHUP_CTE}
SELECT REST_DAYS_DIFF, count(*) AS games, count(*) FILTER (WHERE WIN = 1) AS wins,
    CAST(count(*) FILTER (WHERE WIN = 1) AS DOUBLE) / count(*) AS win_rate
FROM matchups WHERE REST_DAYS_DIFF IS NOT NULL GROUP BY REST_DAYS_DIFF"""

SQL["difference_identity_check"] = f"""WITH {MATCHUP_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{b}_DIFF' AS diff_column,
    CAST(max(abs({b} - OPP_{b} - {b}_DIFF)) FILTER (WHERE {b} IS NOT NULL AND OPP_{b} IS NOT NULL
        AND {b}_DIFF IS NOT NULL) AS DOUBLE) AS max_abs_residual,
    count(*) FILTER (WHERE {b} IS NOT NULL AND OPP_{b} IS NOT NULL AND {b}_DIFF IS NOT NULL) AS rows_checked,
    count(*) FILTER (WHERE ({b}_DIFF IS NULL AND {b} IS NOT NULL AND OPP_{b} IS NOT NULL)
        OR ({b}_DIFF IS NOT NULL AND ({b} IS NULL OR OPP_{b} IS NULL))) AS null_mismatch
FROM matchups""" for b in S.DIFFERENCE_BASES)

SQL["team_form_as_of"] = f"""WITH {CLEAN_LOG_CTE},
f AS (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE DESC, GAME_ID DESC) AS back
    FROM clean_log WHERE SEASON = '2025-26' AND GAME_DATE < DATE '2026-03-01'
)
SELECT TEAM_ID, '2025-26' AS SEASON, max(GAME_DATE) AS last_game, count(*) AS games,
    count(*) FILTER (WHERE WIN = 1) AS wins,
    avg(PTS) FILTER (WHERE back <= 5) AS PTS_FORM5,
    avg(WIN) FILTER (WHERE back <= 5) AS WIN_PCT_FORM5,
    CAST(coalesce(min(back) FILTER (WHERE WIN = 0) - 1, count(*)) AS INTEGER) AS streak
FROM f GROUP BY TEAM_ID"""

# Landed-log checks.
SQL["missing_season_extracts"] = """
SELECT c.SEASON, c.SEASON_TYPE, c.requested FROM season_catalog c
WHERE NOT EXISTS (SELECT 1 FROM team_game_log l WHERE l.SEASON = c.SEASON AND l.SEASON_TYPE = c.SEASON_TYPE)"""

SQL["validate_raw_columns"] = """
SELECT 'missing_columns' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'empty_table', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM team_game_log"""

SQL["validate_clean_log"] = f"""WITH {CLEAN_LOG_CTE},
k AS (SELECT count(*) AS n FROM clean_log GROUP BY SEASON, GAME_ID, TEAM_ID)
SELECT 'duplicate_key' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM k
UNION ALL SELECT 'null_win', count(*) FROM clean_log WHERE WIN IS NULL
UNION ALL SELECT 'null_game_date', count(*) FROM clean_log WHERE GAME_DATE IS NULL
UNION ALL SELECT 'win_domain', count(*) FROM clean_log WHERE WIN IS NOT NULL AND WIN NOT IN (0, 1)"""

SQL["dedup_audit"] = f"""WITH {RAW_LOG_CTE}
SELECT b.SEASON, b.SEASON_TYPE, b.rows_before, coalesce(a.rows_after, 0) AS rows_after,
    b.rows_before - coalesce(a.rows_after, 0) AS removed
FROM (SELECT SEASON, SEASON_TYPE, count(*) AS rows_before FROM requested_lines GROUP BY ALL) b
LEFT JOIN (SELECT SEASON, SEASON_TYPE, count(*) AS rows_after FROM raw_log GROUP BY ALL) a
USING (SEASON, SEASON_TYPE)"""

SQL["duplicate_rows"] = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM team_game_log)) AS distinct_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_game_log)) AS repeated_rows
FROM team_game_log"""

SQL["duplicate_keys"] = f"""
SELECT SEASON_TYPE, count(*) AS key_groups, sum(n) AS rows, sum(n) - count(*) AS extra_rows
FROM (SELECT SEASON, SEASON_TYPE, {_norm_id('GAME_ID')} AS g, TEAM_ID, count(*) AS n
      FROM team_game_log GROUP BY ALL)
GROUP BY SEASON_TYPE"""

SQL["null_counts"] = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM team_game_log"
    for c in _LANDED_COLUMNS)

SQL["value_counts"] = """
SELECT 'WL' AS column_name, WL AS value, count(*) AS rows FROM team_game_log WHERE WL IS NOT NULL GROUP BY WL
UNION ALL
SELECT 'SEASON_TYPE', SEASON_TYPE, count(*) FROM team_game_log WHERE SEASON_TYPE IS NOT NULL GROUP BY SEASON_TYPE"""

SQL["raw_defect_counts"] = f"""
SELECT SEASON, count(*) AS lines,
    count(*) FILTER (WHERE GAME_ID IS NOT NULL AND GAME_ID <> {_norm_id('GAME_ID')}) AS id_needs_normalising,
    count(*) FILTER (WHERE {_int_id('TEAM_ID')} IS NULL) AS bad_team_id,
    count(*) FILTER (WHERE {_date('GAME_DATE')} IS NULL) AS bad_date,
    count(*) FILTER (WHERE WL IS NULL OR WL NOT IN ('W', 'L')) AS bad_outcome,
    count(*) FILTER (WHERE {_measure('PTS')} IS NULL) AS bad_points
FROM team_game_log GROUP BY SEASON"""

# Clean-log profiles.
SQL["table_profile"] = f"WITH {CLEAN_LOG_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i} AS position, count({c}) AS non_null, "
    f"count(*) AS row_count FROM clean_log" for i, (c, t) in enumerate(S.CLEAN_TYPES, start=1))

SQL["describe_measures"] = f"WITH {CLEAN_LOG_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count({m}) AS count, round(avg({m}), 10) AS mean,
    round(stddev_samp({m}), 10) AS std, min({m}) AS min, round(quantile_cont({m}, 0.25), 10) AS q25,
    round(quantile_cont({m}, 0.5), 10) AS q50, round(quantile_cont({m}, 0.75), 10) AS q75, max({m}) AS max
FROM clean_log""" for m in S.MEASURES)

SQL["date_range"] = f"""WITH {CLEAN_LOG_CTE}
SELECT min(GAME_DATE) AS first_game, max(GAME_DATE) AS last_game, count(*) AS rows FROM clean_log"""

SQL["teams_per_season"] = f"""WITH {CLEAN_LOG_CTE}
SELECT SEASON, count(DISTINCT TEAM_ID) AS teams FROM clean_log GROUP BY SEASON"""

SQL["season_summary"] = f"""WITH {CLEAN_LOG_CTE}
SELECT SEASON, count(*) AS TEAM_GAME_ROWS, count(DISTINCT GAME_ID) AS UNIQUE_GAMES,
    count(DISTINCT TEAM_ID) AS TEAMS, min(GAME_DATE) AS FIRST_GAME, max(GAME_DATE) AS LAST_GAME
FROM clean_log GROUP BY SEASON"""

SQL["game_size_distribution"] = f"""WITH {CLEAN_LOG_CTE}
SELECT rows_per_game, count(*) AS games
FROM (SELECT SEASON, GAME_ID, count(*) AS rows_per_game FROM clean_log GROUP BY ALL) GROUP BY rows_per_game"""

SQL["measure_histogram"] = f"""WITH {CLEAN_LOG_CTE},
v AS (SELECT PTS AS x FROM clean_log WHERE PTS IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 10 AS lower, b.lo + bins.bin * (b.hi - b.lo) / 10 AS upper,
    (SELECT count(*) FROM v WHERE CAST(least(10, 1 + floor(10 * (v.x - b.lo) / (b.hi - b.lo))) AS INTEGER) = bins.bin)
        AS count
FROM bins, b"""

SQL["team_name_history"] = f"""WITH {CLEAN_LOG_CTE}
SELECT TEAM_ID, {_strip('TEAM_NAME')} AS name, min(SEASON) AS first_season, max(SEASON) AS last_season,
    count(*) AS games
FROM clean_log GROUP BY ALL"""

SQL["refresh_team_directory"] = f"""WITH {CLEAN_LOG_CTE},
s AS (
    SELECT TEAM_ID, arg_max(struct_pack(n := TEAM_NAME, a := TEAM_ABBREVIATION), (GAME_DATE, GAME_ID, SEASON)).n AS TEAM_NAME,
        arg_max(struct_pack(n := TEAM_NAME, a := TEAM_ABBREVIATION), (GAME_DATE, GAME_ID, SEASON)).a AS TEAM_ABBREVIATION,
        min(GAME_DATE) AS first_game, max(GAME_DATE) AS last_game, count(*) AS games
    FROM clean_log GROUP BY TEAM_ID
)
SELECT s.*, t.full_name AS directory_name, t.league FROM s LEFT JOIN teams t ON t.id = s.TEAM_ID"""

_TOTALS_SUMMED = ", ".join(f"sum({m}) AS {m}" for m in
                           ["FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "REB", "AST", "TOV", "PTS", "PLUS_MINUS"])


def _r3(num: str, den: str) -> str:
    return f"CAST(round(CAST(CAST({num} AS DOUBLE) / NULLIF({den}, 0) AS DECIMAL(38, 18)), 3) AS DOUBLE)"


SQL["season_totals_from_logs"] = f"""WITH {CLEAN_LOG_CTE},
o AS (
    SELECT c.*,
        (SELECT sum(x.BLK) FROM clean_log x WHERE x.SEASON = c.SEASON AND x.GAME_ID = c.GAME_ID
            AND x.TEAM_ID <> c.TEAM_ID) AS opp_blk,
        (SELECT sum(x.PF) FROM clean_log x WHERE x.SEASON = c.SEASON AND x.GAME_ID = c.GAME_ID
            AND x.TEAM_ID <> c.TEAM_ID) AS opp_pf
    FROM clean_log c
),
t AS (
    SELECT SEASON, TEAM_ID, count(*) AS GP, count(*) FILTER (WHERE WIN = 1) AS W,
        count(*) FILTER (WHERE WIN = 0) AS L, {_TOTALS_SUMMED}, sum(opp_blk) AS BLKA, sum(opp_pf) AS PFD
    FROM o GROUP BY SEASON, TEAM_ID
)
SELECT SEASON, TEAM_ID, GP, W, L, {_r3('W', 'GP')} AS W_PCT, FGM, FGA, {_r3('FGM', 'FGA')} AS FG_PCT,
    FG3M, FG3A, {_r3('FG3M', 'FG3A')} AS FG3_PCT, FTM, FTA, {_r3('FTM', 'FTA')} AS FT_PCT,
    REB, AST, TOV, PTS, PLUS_MINUS, BLKA, PFD
FROM t"""

# Season totals.
SQL["upsert_season_totals"] = f"WITH {CURRENT_TOTALS_CTE} SELECT * FROM current_totals"

SQL["standings"] = f"""WITH {CURRENT_TOTALS_CTE}
SELECT SEASON, CAST(row_number() OVER (PARTITION BY SEASON ORDER BY W_PCT DESC NULLS LAST, TEAM_ID) AS INTEGER)
    AS position, TEAM_ID, TEAM_NAME, W, L, W_PCT
FROM current_totals"""

SQL["leaderboards"] = f"WITH {CURRENT_TOTALS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT SEASON, '{m}' AS measure,
    CAST(row_number() OVER (PARTITION BY SEASON ORDER BY {m} DESC, TEAM_ID) AS INTEGER) AS position,
    TEAM_ID, CAST({m} AS DOUBLE) AS value FROM current_totals WHERE {m} IS NOT NULL) WHERE position <= 5"""
    for m in S.LEADERBOARD_MEASURES)

_RANKS = ",\n    ".join(
    f"CAST(CASE WHEN {m} IS NOT NULL THEN rank() OVER (PARTITION BY SEASON, {m} IS NULL ORDER BY {m} "
    f"{'ASC' if m in S.ASCENDING_RANK_MEASURES else 'DESC'}) END AS INTEGER) AS {m}_RANK"
    for m in S.TOTAL_MEASURES)

SQL["metric_ranks"] = f"""WITH {CURRENT_TOTALS_CTE}
SELECT SEASON, TEAM_ID,
    {_RANKS}
FROM current_totals"""


def _corr(a: str, b: str) -> tuple[str, str]:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    r = (f"round(CASE WHEN {n} >= 2 THEN covar_pop({a}, {b}) FILTER (WHERE {both}) / "
         f"NULLIF(stddev_pop({a}) FILTER (WHERE {both}) * stddev_pop({b}) FILTER (WHERE {both}), 0) END, 10)")
    return n, r


SQL["pair_correlation"] = f"WITH {CURRENT_TOTALS_CTE}\n" + "\nUNION ALL\n".join(
    "SELECT SEASON, '{m}' AS measure, {n} AS n, {r} AS r FROM current_totals GROUP BY SEASON".format(
        m=m, n=_corr("W_PCT", m)[0], r=_corr("W_PCT", m)[1]) for m in S.WIN_PCT_PARTNERS)

SQL["correlation_matrix"] = f"WITH {CURRENT_TOTALS_CTE}\n" + "\nUNION ALL\n".join(
    "SELECT SEASON, '{a}' AS col_a, '{b}' AS col_b, {n} AS n, {r} AS r FROM current_totals GROUP BY SEASON".format(
        a=a, b=b, n=_corr(a, b)[0], r=_corr(a, b)[1]) for a in S.TOTAL_MEASURES for b in S.TOTAL_MEASURES)

SQL["target_correlations"] = f"WITH {CURRENT_TOTALS_CTE}, c AS (\n" + "\nUNION ALL\n".join(
    "SELECT SEASON, '{m}' AS measure, {r} AS r FROM current_totals GROUP BY SEASON".format(
        m=m, r=_corr("W_PCT", m)[1]) for m in ["TEAM_ID", *S.TOTAL_MEASURES]) + """)
SELECT SEASON, CAST(row_number() OVER (PARTITION BY SEASON ORDER BY r DESC NULLS LAST, measure) AS INTEGER)
    AS position, measure, r FROM c"""

SQL["trend_outliers"] = f"WITH {CURRENT_TOTALS_CTE}, long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT SEASON, TEAM_ID, '{m}' AS measure, CAST({m} AS DOUBLE) AS x, W_PCT AS y FROM current_totals "
    f"WHERE {m} IS NOT NULL AND W_PCT IS NOT NULL" for m in S.TREND_MEASURES) + """),
fit AS (SELECT SEASON, measure, covar_pop(x, y) / NULLIF(var_pop(x), 0) AS b, avg(x) AS mx, avg(y) AS my
        FROM long GROUP BY SEASON, measure),
res AS (SELECT l.SEASON, l.measure, l.TEAM_ID, l.y - (f.my - f.b * f.mx + f.b * l.x) AS residual
        FROM long l JOIN fit f USING (SEASON, measure) WHERE f.b IS NOT NULL)
SELECT * FROM (
    SELECT SEASON, measure,
        CAST(row_number() OVER (PARTITION BY SEASON, measure ORDER BY abs(residual) DESC, TEAM_ID) AS INTEGER)
            AS position, TEAM_ID, round(residual, 10) AS residual FROM res)
WHERE position <= 5"""

# Score ledger.
SQL["classification_metrics"] = f"WITH {SETTLED_SCORES_CTE} SELECT * FROM metrics"

SQL["roc_auc"] = f"""WITH {SETTLED_SCORES_CTE}
SELECT model_name, n_pos, n_neg, roc_auc FROM auc"""

SQL["confusion_matrix"] = f"""WITH {SETTLED_SCORES_CTE}
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS rows FROM confusion
UNION ALL SELECT model_name, 0, 1, fp FROM confusion
UNION ALL SELECT model_name, 1, 0, fn FROM confusion
UNION ALL SELECT model_name, 1, 1, tp FROM confusion"""

SQL["classification_report"] = f"""WITH {SETTLED_SCORES_CTE},
c AS (
    SELECT model_name, n, tp + fn AS s1, tn + fp AS s0,
        coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS r1,
        coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1,
        coalesce(tn / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0.0) AS r0,
        coalesce(2 * tn / NULLIF(2 * tn + fn + fp, 0), 0.0) AS f0,
        coalesce((tp + tn) / NULLIF(n, 0), 0.0) AS acc
    FROM confusion
)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM c
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, n FROM c
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM c
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
    (f0 * s0 + f1 * s1) / n, n FROM c"""

SQL["model_comparison"] = f"""WITH {SETTLED_SCORES_CTE}
SELECT *, CAST(rank() OVER (ORDER BY roc_auc DESC NULLS LAST) AS INTEGER) AS auc_rank FROM comparison"""

SQL["best_model_per_metric"] = f"""WITH {SETTLED_SCORES_CTE},
long AS (
    SELECT 'accuracy' AS metric, model_name, accuracy AS value FROM comparison
    UNION ALL SELECT 'precision', model_name, precision FROM comparison
    UNION ALL SELECT 'recall', model_name, recall FROM comparison
    UNION ALL SELECT 'f1', model_name, f1 FROM comparison
    UNION ALL SELECT 'roc_auc', model_name, roc_auc FROM comparison
)
SELECT metric, model_name, value FROM long
WHERE value IS NOT NULL AND value = (SELECT max(value) FROM long x WHERE x.metric = long.metric)"""

SQL["paired_probability_gap"] = f"""WITH {SETTLED_SCORES_CTE}
SELECT model_name, SEASON, GAME_ID, sum(prob_win) AS prob_sum, abs(sum(prob_win) - 1) AS gap
FROM latest_scores WHERE prob_win IS NOT NULL
GROUP BY model_name, SEASON, GAME_ID HAVING count(*) = 2"""

SQL["totals_reconciliation"] = f"""WITH logs AS ({SQL["season_totals_from_logs"]}), {CURRENT_TOTALS_CTE}
SELECT coalesce(l.SEASON, c.SEASON) AS SEASON, coalesce(l.TEAM_ID, c.TEAM_ID) AS TEAM_ID,
    l.GP AS log_GP, c.GP AS service_GP, l.W AS log_W, c.W AS service_W, l.L AS log_L, c.L AS service_L,
    l.PTS AS log_PTS, CAST(c.PTS AS DOUBLE) AS service_PTS,
    l.GP - c.GP AS GP_diff, l.W - c.W AS W_diff, l.L - c.L AS L_diff, l.PTS - c.PTS AS PTS_diff
FROM logs l FULL OUTER JOIN current_totals c ON l.SEASON = c.SEASON AND l.TEAM_ID = c.TEAM_ID"""

SQL["settle_score_ledger"] = f"""WITH {CLEAN_LOG_CTE},
results AS (SELECT SEASON, GAME_ID, TEAM_ID, min(WL) AS result FROM clean_log GROUP BY ALL)
SELECT s.score_id, s.model_name, s.SEASON, s.GAME_ID, s.TEAM_ID, s.prob_win, coalesce(s.outcome, r.result) AS outcome, s.scored_at,
    CASE WHEN s.outcome IS NULL AND r.result IS NOT NULL THEN 'settled' WHEN s.outcome IS NULL THEN 'open'
        WHEN s.outcome <> r.result THEN 'conflict' ELSE 'unchanged' END AS status
FROM model_scores s LEFT JOIN results r ON s.SEASON = r.SEASON AND s.GAME_ID = r.GAME_ID AND s.TEAM_ID = r.TEAM_ID"""

SQL["team_schedule_density"] = f"""WITH {CLEAN_LOG_CTE}
SELECT a.SEASON, a.GAME_ID, a.TEAM_ID, a.GAME_DATE, count(b.GAME_DATE) AS GAMES_LAST_7_DAYS
FROM (SELECT *, row_number() OVER () AS line FROM clean_log) a LEFT JOIN clean_log b
    ON a.SEASON = b.SEASON AND a.TEAM_ID = b.TEAM_ID AND date_diff('day', b.GAME_DATE, a.GAME_DATE) BETWEEN 1 AND 7
GROUP BY a.line, a.SEASON, a.GAME_ID, a.TEAM_ID, a.GAME_DATE"""

SQL["game_results"] = f"""WITH {CLEAN_LOG_CTE},
g AS (SELECT SEASON, GAME_ID, min(GAME_DATE) AS GAME_DATE, count(*) AS n, sum(HOME_GAME) AS homes, sum(WIN) AS wins,
    max(PTS) FILTER (WHERE WIN = 1) AS won, max(PTS) FILTER (WHERE WIN = 0) AS lost FROM clean_log GROUP BY SEASON, GAME_ID),
s AS (SELECT *, CASE WHEN n <> 2 THEN 'not_two_teams' WHEN homes <> 1 THEN 'home_unclear' WHEN wins <> 1 THEN 'result_conflict'
    WHEN won <= lost THEN 'score_conflict' ELSE 'ok' END AS status, n = 2 AND homes = 1 AS clear FROM g)
SELECT s.SEASON, s.GAME_ID, s.GAME_DATE, h.TEAM_ID AS HOME_TEAM_ID, a.TEAM_ID AS AWAY_TEAM_ID, h.PTS AS HOME_PTS, a.PTS AS AWAY_PTS,
    h.WIN AS HOME_WIN, s.status
FROM s LEFT JOIN clean_log h ON s.clear AND h.SEASON = s.SEASON AND h.GAME_ID = s.GAME_ID AND h.HOME_GAME = 1
LEFT JOIN clean_log a ON s.clear AND a.SEASON = s.SEASON AND a.GAME_ID = s.GAME_ID AND a.HOME_GAME = 0"""

SQL["sorted_game_log"] = f"""WITH {CLEAN_LOG_CTE}
SELECT row_number() OVER (ORDER BY GAME_DATE, GAME_ID, TEAM_ID, SEASON) AS position, SEASON, GAME_DATE, GAME_ID, TEAM_ID, TEAM_NAME FROM clean_log"""

SQL["extract_type_drift"] = r"""
WITH texts AS (
  UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM team_game_log) ON COLUMNS(* EXCLUDE source_file) INTO NAME column_name VALUE value
), typed AS (
  SELECT source_file, column_name, CASE
    WHEN regexp_full_match(value, '-?(0|[1-9][0-9]*)') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN regexp_full_match(value, '-?(0|[1-9][0-9]*)\.[0-9]+') THEN 'double'
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL THEN 'date'
    ELSE 'string' END AS type
  FROM texts WHERE value NOT IN ('', 'NaN', 'NA', 'N/A')
), extracts AS (
  SELECT source_file, column_name, CASE WHEN count(DISTINCT type) = 1 THEN min(type)
    WHEN bool_and(type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS type
  FROM typed GROUP BY ALL
)
SELECT column_name, CASE WHEN bool_and(type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS common_type,
  count(*) FILTER (type = 'bigint') AS bigint_extracts, count(*) FILTER (type = 'double') AS double_extracts,
  count(*) FILTER (type = 'date') AS date_extracts, count(*) FILTER (type = 'string') AS string_extracts
FROM extracts GROUP BY column_name HAVING count(DISTINCT type) > 1"""


SQL["team_efficiency"] = f"""WITH {CLEAN_LOG_CTE},
s AS (SELECT *, FGA + 0.44 * FTA - OREB + TOV AS poss, row_number() OVER () AS line FROM clean_log),
g AS (SELECT SEASON, GAME_ID FROM s GROUP BY ALL HAVING count(*) = 2 AND count(poss + PTS + MIN) = 2),
t AS (SELECT a.SEASON, a.TEAM_ID, count(*) AS games, sum(a.PTS) AS pts, sum(b.PTS) AS allowed, sum(a.poss) AS own, sum(b.poss) AS other, sum(a.MIN) AS minutes
    FROM g JOIN s a USING (SEASON, GAME_ID) JOIN s b ON a.SEASON = b.SEASON AND a.GAME_ID = b.GAME_ID AND a.line <> b.line GROUP BY a.SEASON, a.TEAM_ID)
SELECT SEASON, TEAM_ID, games, 100 * pts / nullif(own, 0) AS offensive_rating, 100 * allowed / nullif(other, 0) AS defensive_rating,
    100 * pts / nullif(own, 0) - 100 * allowed / nullif(other, 0) AS net_rating, 240 * (own + other) / 2 / nullif(minutes, 0) AS pace FROM t"""

SQL["model_difference_tests"] = f"""WITH {SETTLED_SCORES_CTE},
r AS (SELECT model_name, SEASON, GAME_ID, TEAM_ID, (prob_win > 0.5) = (outcome = 'W') AS ok FROM latest_scores WHERE prob_win IS NOT NULL AND outcome IN ('W', 'L')),
c AS (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n, count(*) FILTER (a.ok AND NOT b.ok) AS x, count(*) FILTER (b.ok AND NOT a.ok) AS y
    FROM r a JOIN r b ON a.SEASON = b.SEASON AND a.GAME_ID = b.GAME_ID AND a.TEAM_ID = b.TEAM_ID AND a.model_name < b.model_name GROUP BY ALL),
heads AS (SELECT *, x + y AS m, unnest(range(0, least(x, y) + 1)) AS j FROM c),
p AS (SELECT model_a, model_b, n, x, y, least(1, 2 * sum(exp(lgamma(m + 1) - lgamma(j + 1) - lgamma(m - j + 1) - m * ln(2)))) AS p FROM heads GROUP BY ALL)
SELECT model_a, model_b, n, x AS only_a_right, y AS only_b_right, (x - y) / n AS accuracy_gap, CASE WHEN x + y = 0 THEN 1.0 WHEN p < 1e-12 THEN 0.0 ELSE p END AS p_value FROM p"""
