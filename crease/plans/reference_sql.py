"""Reference SQL for DuckDB over the raw tables, registered as views under
their own names (raw_matches, info_files, raw_deliveries, fixtures,
team_aliases).

Each constant is a complete query whose result must equal the Spark job of the
same name.  The SQL rebuilds the published tables independently — info files
are parsed line by line, linking is a plain band join with a ranked pick, and
ids are a global row number — so agreement is a real check on the Spark plans
rather than a restatement of them.
"""

from __future__ import annotations

from crease.functions.columns import UNICODE_SPACE

# The white space set as a DuckDB expression: chr() of each code point.
_WS = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_SPACE)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _date(expr: str) -> str:
    text = f"replace({expr}, '/', '-')"
    return (f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN try_strptime({text}, '%Y-%m-%d')::DATE END")


def _team(alias: str, expr: str) -> str:
    return f"coalesce({alias}.canonical, {_strip(expr)})"


def _round(num: str, den: str, factor: int = 1) -> str:
    """factor * num / den rounded half-up to 2 places, in exact integers."""
    return (f"CASE WHEN ({den}) > 0 THEN ((200 * {factor} * ({num})::HUGEINT + ({den})) "
            f"// (2 * ({den})))::DOUBLE / 100 END")


_MATCH_TAIL = ("season, city, venue, team1, team2, toss_winner, toss_decision, team1_runs, "
               "team1_wickets, team2_runs, team2_wickets, winner, result_type, win_by_runs, "
               "win_by_wickets, player_of_match, match_referee, umpire1, umpire2, tv_umpire, "
               "reserve_umpire, overs_limit, team1_players, team2_players, year")

_LIMITS = {
    "season": 50, "city": 100, "venue": 255, "team1": 100, "team2": 100,
    "toss_winner": 100, "toss_decision": 50, "winner": 100, "result_type": 50,
    "player_of_match": 100, "match_referee": 100, "umpire1": 100, "umpire2": 100,
    "tv_umpire": 100, "reserve_umpire": 100,
}
_WITHIN_LIMITS = " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in _LIMITS.items())

_CREDITED = "('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')"

# Common table expressions rebuilding every intermediate and published table.
PUBLISHED_TABLES = f"""
WITH
idx_lines AS (
  SELECT file_name,
         CASE WHEN regexp_matches(file_name, '^[0-9]+_info[.]csv$')
              THEN try_cast(regexp_extract(file_name, '^([0-9]+)_info[.]csv$', 1) AS BIGINT) END AS match_id,
         list_filter(list_transform(string_split_regex(content, '\\r\\n|\\r|\\n'),
                                    lambda l: string_split({_strip('l')}, ',')),
                     lambda f: len(f) >= 3 AND f[1] = 'info') AS info
  FROM info_files),
idx_fields AS (
  SELECT file_name, match_id,
         list_filter(info, lambda f: f[2] = 'date') AS dates,
         list_filter(info, lambda f: f[2] = 'team') AS teams
  FROM idx_lines),
idx_parsed AS (
  SELECT file_name, match_id,
         CASE WHEN len(dates) > 0 THEN dates[len(dates)][3] END AS date_text,
         len(teams) AS n_teams,
         CASE WHEN len(teams) >= 1 THEN teams[1][3] END AS ta,
         CASE WHEN len(teams) >= 2 THEN teams[2][3] END AS tb
  FROM idx_fields),
idx_all AS (
  SELECT p.file_name, p.match_id, {_date('p.date_text')} AS index_date,
         least({_team('a1', 'p.ta')}, {_team('a2', 'p.tb')}) AS team_lo,
         greatest({_team('a1', 'p.ta')}, {_team('a2', 'p.tb')}) AS team_hi,
         CASE WHEN p.match_id IS NULL THEN 'bad_name'
              WHEN p.date_text IS NULL THEN 'no_date'
              WHEN p.n_teams < 2 THEN 'too_few_teams'
              WHEN {_date('p.date_text')} IS NULL THEN 'bad_date' END AS reason
  FROM idx_parsed p
  LEFT JOIN team_aliases a1 ON a1.alias = {_strip('p.ta')}
  LEFT JOIN team_aliases a2 ON a2.alias = {_strip('p.tb')}),
match_index AS (SELECT match_id, index_date, team_lo, team_hi FROM idx_all WHERE reason IS NULL),
ms_prepared AS (
  SELECT r.date, r.season, coalesce(r.city, 'Unknown') AS city, r.venue,
         {_team('a1', 'r.team1')} AS team1, {_team('a2', 'r.team2')} AS team2,
         {_team('a3', 'r.toss_winner')} AS toss_winner, r.toss_decision,
         r.team1_runs, r.team1_wickets, r.team2_runs, r.team2_wickets,
         coalesce(a4.canonical, {_strip('r.winner')}, 'No Result') AS winner,
         coalesce(r.result_type, 'No Result') AS result_type, r.win_by_runs, r.win_by_wickets,
         coalesce(r.player_of_match, 'Unknown') AS player_of_match,
         coalesce(r.match_referee, 'Unknown') AS match_referee,
         coalesce(r.umpire1, 'Unknown') AS umpire1, coalesce(r.umpire2, 'Unknown') AS umpire2,
         coalesce(r.tv_umpire, 'Unknown') AS tv_umpire,
         coalesce(r.reserve_umpire, 'Unknown') AS reserve_umpire,
         r.overs_limit, r.team1_players, r.team2_players, r.year
  FROM raw_matches r
  LEFT JOIN team_aliases a1 ON a1.alias = {_strip('r.team1')}
  LEFT JOIN team_aliases a2 ON a2.alias = {_strip('r.team2')}
  LEFT JOIN team_aliases a3 ON a3.alias = {_strip('r.toss_winner')}
  LEFT JOIN team_aliases a4 ON a4.alias = {_strip('r.winner')}),
ms_unique AS (SELECT DISTINCT * FROM ms_prepared),
clean_matches AS (
  SELECT {_date('date')} AS date, {_MATCH_TAIL}
  FROM ms_unique WHERE {_date('date')} IS NOT NULL),
cm AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN team1 IS NOT NULL AND team2 IS NOT NULL THEN least(team1, team2) END AS lo,
         CASE WHEN team1 IS NOT NULL AND team2 IS NOT NULL THEN greatest(team1, team2) END AS hi
  FROM clean_matches),
cand AS (
  SELECT cm.rid, i.match_id, i.index_date, abs(datediff('day', cm.date, i.index_date)) AS gap
  FROM cm JOIN match_index i
    ON i.team_lo = cm.lo AND i.team_hi = cm.hi AND abs(datediff('day', cm.date, i.index_date)) <= 1),
best AS (
  SELECT rid, match_id, gap, index_date FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY gap, match_id) AS rn FROM cand)
  WHERE rn = 1),
link_full AS (
  SELECT b.match_id, b.gap::INTEGER AS gap, cm.date, {', '.join('cm.' + c.strip() for c in _MATCH_TAIL.split(','))},
         b.index_date
  FROM cm LEFT JOIN best b ON b.rid = cm.rid),
link_match_ids AS (SELECT * EXCLUDE (index_date) FROM link_full),
id_counts AS (
  SELECT match_id, count(*) AS n FROM link_match_ids WHERE match_id IS NOT NULL GROUP BY match_id),
publish_matches AS (
  SELECT l.match_id, l.date, {', '.join('l.' + c.strip() for c in _MATCH_TAIL.split(','))}
  FROM link_match_ids l JOIN id_counts c ON c.match_id = l.match_id
  WHERE c.n = 1 AND {_WITHIN_LIMITS}),
has_master AS (SELECT count(*) > 0 AS m FROM raw_deliveries WHERE source_file = 'all_matches.csv'),
scoped AS (
  SELECT * FROM raw_deliveries
  WHERE source_file = 'all_matches.csv' OR NOT (SELECT m FROM has_master)),
latest AS (SELECT source_file, max(arrived_at) AS arrived_at FROM scoped GROUP BY source_file),
kept AS (
  SELECT s.* FROM scoped s
  JOIN latest l ON s.source_file = l.source_file AND s.arrived_at = l.arrived_at),
clean_deliveries AS (
  SELECT k.match_id, k.season, {_date('k.start_date')} AS start_date, k.venue, k.innings,
         TRY_CAST(k.ball AS DECIMAL(4,2)) AS ball, k.actual_delivery,
         {_team('a1', 'k.batting_team')} AS batting_team, {_team('a2', 'k.bowling_team')} AS bowling_team,
         k.striker AS batsman, k.non_striker, k.bowler, k.runs_off_bat AS batsman_runs, k.extras,
         coalesce(k.wides, 0) AS wides, coalesce(k.noballs, 0) AS noballs,
         coalesce(k.byes, 0) AS byes, coalesce(k.legbyes, 0) AS legbyes,
         coalesce(k.penalty, 0) AS penalty,
         coalesce(k.non_boundary IN ('True', '1', '1.0'), false) AS non_boundary,
         k.wicket_type AS dismissal_kind, coalesce(k.player_dismissed, 'Not Out') AS player_dismissed,
         k.other_wicket_type, k.other_player_dismissed, k.fielder_1, k.fielder_2, k.fielder_3,
         k.runs_off_bat + k.extras AS total_runs
  FROM kept k
  LEFT JOIN team_aliases a1 ON a1.alias = {_strip('k.batting_team')}
  LEFT JOIN team_aliases a2 ON a2.alias = {_strip('k.bowling_team')}),
deliveries AS (
  SELECT * FROM clean_deliveries WHERE match_id IN (SELECT match_id FROM publish_matches))
"""

BUILD_MATCH_INDEX = PUBLISHED_TABLES + "SELECT * FROM match_index"

INFO_FILE_REJECTS = PUBLISHED_TABLES + "SELECT file_name, reason FROM idx_all WHERE reason IS NOT NULL"

CLEAN_MATCHES = PUBLISHED_TABLES + "SELECT * FROM clean_matches"

LINK_MATCH_IDS = PUBLISHED_TABLES + "SELECT * FROM link_match_ids"

LINK_AUDIT = PUBLISHED_TABLES + """
SELECT CASE WHEN match_id IS NULL THEN 'unmapped' ELSE 'fuzzy' END AS status,
       date, team1, team2, match_id, index_date, gap
FROM link_full WHERE match_id IS NULL OR gap > 0"""

PUBLISH_MATCHES = PUBLISHED_TABLES + "SELECT * FROM publish_matches"

CLEAN_DELIVERIES = PUBLISHED_TABLES + "SELECT * FROM clean_deliveries"

_DELIVERY_ORDER = ("match_id, innings, ball, season, start_date, venue, actual_delivery, batting_team, "
                   "bowling_team, batsman, non_striker, bowler, batsman_runs, extras, wides, noballs, "
                   "byes, legbyes, penalty, non_boundary, dismissal_kind, player_dismissed, "
                   "other_wicket_type, other_player_dismissed, fielder_1, fielder_2, fielder_3, total_runs")

PUBLISH_DELIVERIES = PUBLISHED_TABLES + f"""
SELECT row_number() OVER (ORDER BY {', '.join(c.strip() + ' NULLS FIRST' for c in _DELIVERY_ORDER.split(','))})::BIGINT
         AS id, *
FROM deliveries"""

DUPLICATE_MATCH_ROWS = PUBLISHED_TABLES + """
SELECT date, team1, team2, venue, copies
FROM (SELECT *, count(*) AS copies FROM ms_prepared GROUP BY ALL)
WHERE copies > 1"""

TEAM_WINS = PUBLISHED_TABLES + """
SELECT winner, count(*) AS wins FROM publish_matches
WHERE winner IS NOT NULL AND winner <> 'No Result' GROUP BY winner ORDER BY wins DESC"""

TEAM_WINS_BY_SEASON = PUBLISHED_TABLES + """
SELECT season, winner, count(*) AS wins FROM publish_matches
WHERE winner IS NOT NULL AND winner <> 'No Result' GROUP BY season, winner"""

MATCHES_PER_SEASON = PUBLISHED_TABLES + """
SELECT season, count(*) AS total_matches FROM publish_matches GROUP BY season ORDER BY season"""

_OUTCOME = ("CASE WHEN toss_winner = winner THEN 'Won Toss & Won Match' "
            "ELSE 'Won Toss & Lost/No Result' END")

TOSS_IMPACT = PUBLISHED_TABLES + f"""
SELECT {_OUTCOME} AS toss_match_outcome, count(*) AS match_count,
       {_round('count(*)', '(SELECT count(*) FROM publish_matches)', 100)} AS percentage
FROM publish_matches GROUP BY 1"""

TOSS_IMPACT_BY_DECISION = PUBLISHED_TABLES + f"""
SELECT toss_decision, toss_match_outcome, match_count,
       {_round('match_count', 'sum(match_count) OVER (PARTITION BY toss_decision)', 100)} AS percentage
FROM (SELECT toss_decision, {_OUTCOME} AS toss_match_outcome, count(*) AS match_count
      FROM publish_matches GROUP BY 1, 2)"""

TOSS_IMPACT_BY_SEASON = PUBLISHED_TABLES + f"""
SELECT season, toss_match_outcome, match_count,
       {_round('match_count', 'sum(match_count) OVER (PARTITION BY season)', 100)} AS percentage
FROM (SELECT season, {_OUTCOME} AS toss_match_outcome, count(*) AS match_count
      FROM publish_matches GROUP BY 1, 2)"""

MOST_PLAYED_VENUES = PUBLISHED_TABLES + """
SELECT venue, count(*) AS match_count FROM publish_matches
GROUP BY venue ORDER BY match_count DESC, venue LIMIT 10"""

PLAYER_OF_MATCH_LEADERS = PUBLISHED_TABLES + """
SELECT player_of_match, count(*) AS awards FROM publish_matches
WHERE player_of_match <> 'Unknown'
GROUP BY player_of_match ORDER BY awards DESC, player_of_match LIMIT 10"""

TEAM_RECORDS = PUBLISHED_TABLES + f"""
SELECT team, count(*) AS played,
       count(*) FILTER (WHERE winner = team) AS won,
       count(*) FILTER (WHERE winner = 'No Result') AS no_result,
       {_round("count(*) FILTER (WHERE winner = team)", 'count(*)', 100)} AS win_pct
FROM (SELECT match_id, team1 AS team, winner FROM publish_matches WHERE team1 IS NOT NULL
      UNION
      SELECT match_id, team2 AS team, winner FROM publish_matches WHERE team2 IS NOT NULL)
GROUP BY team"""

HEAD_TO_HEAD_RECORDS = PUBLISHED_TABLES + """
SELECT least(team1, team2) AS team_lo, greatest(team1, team2) AS team_hi, count(*) AS matches,
       count(*) FILTER (WHERE winner = least(team1, team2)) AS lo_wins,
       count(*) FILTER (WHERE winner = greatest(team1, team2)) AS hi_wins,
       count(*) FILTER (WHERE winner IS NULL OR winner NOT IN (team1, team2)) AS other
FROM publish_matches
WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2
GROUP BY 1, 2"""

TOP_BATSMEN = PUBLISHED_TABLES + """
SELECT batsman, sum(batsman_runs)::BIGINT AS runs FROM deliveries
GROUP BY batsman ORDER BY runs DESC NULLS FIRST, batsman LIMIT 10"""

TOP_BOWLERS = PUBLISHED_TABLES + f"""
SELECT bowler, count(*) AS wickets FROM deliveries WHERE dismissal_kind IN {_CREDITED}
GROUP BY bowler ORDER BY wickets DESC, bowler LIMIT 10"""

TOP_BATSMEN_BY_SEASON = PUBLISHED_TABLES + """
SELECT season, rank, batsman, runs FROM (
  SELECT season, batsman, runs,
         row_number() OVER (PARTITION BY season ORDER BY runs DESC NULLS FIRST, batsman)::INTEGER AS rank
  FROM (SELECT season, batsman, sum(batsman_runs)::BIGINT AS runs FROM deliveries GROUP BY 1, 2))
WHERE rank <= 10"""

TOP_BOWLERS_BY_SEASON = PUBLISHED_TABLES + f"""
SELECT season, rank, bowler, wickets FROM (
  SELECT season, bowler, wickets,
         row_number() OVER (PARTITION BY season ORDER BY wickets DESC, bowler)::INTEGER AS rank
  FROM (SELECT season, bowler, count(*) AS wickets FROM deliveries
        WHERE dismissal_kind IN {_CREDITED} GROUP BY 1, 2))
WHERE rank <= 10"""

VENUE_SCORING = PUBLISHED_TABLES + f"""
SELECT venue, {_round('sum(match_runs)', 'count(match_runs)')} AS avg_match_runs,
       count(DISTINCT match_id) AS matches_played
FROM (SELECT match_id, venue, sum(total_runs) AS match_runs FROM deliveries GROUP BY 1, 2)
GROUP BY venue HAVING count(DISTINCT match_id) >= 10
ORDER BY avg_match_runs DESC NULLS FIRST, venue LIMIT 10"""

VENUE_SCORING_BY_SEASON = PUBLISHED_TABLES + f"""
SELECT season, venue, {_round('sum(match_runs)', 'count(match_runs)')} AS avg_match_runs,
       count(DISTINCT match_id) AS matches_played
FROM (SELECT match_id, season, venue, sum(total_runs) AS match_runs FROM deliveries GROUP BY 1, 2, 3)
GROUP BY season, venue"""

INNINGS_TOTALS = PUBLISHED_TABLES + """
SELECT match_id, innings, batting_team, sum(total_runs)::BIGINT AS runs,
       count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> 'retired hurt') AS wickets,
       count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
       count(*) AS deliveries
FROM deliveries GROUP BY 1, 2, 3"""

TEAM_SEASON_BATTING = PUBLISHED_TABLES + f"""
SELECT season, batting_team, runs, legal_balls, wickets_lost,
       {_round('runs', 'legal_balls', 6)} AS run_rate
FROM (SELECT season, batting_team, sum(total_runs)::BIGINT AS runs,
             count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
             count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> 'retired hurt')
               AS wickets_lost
      FROM deliveries GROUP BY 1, 2)"""

DISMISSAL_BREAKDOWN = PUBLISHED_TABLES + f"""
SELECT season, dismissal_kind, count(*) AS dismissals, dismissal_kind IN {_CREDITED} AS credited
FROM deliveries WHERE dismissal_kind IS NOT NULL GROUP BY 1, 2"""

LEAGUE_TOTALS = PUBLISHED_TABLES + f"""
SELECT (SELECT count(*) FROM publish_matches) AS total_matches,
       sum(total_runs)::BIGINT AS total_runs,
       count(*) FILTER (WHERE dismissal_kind IN {_CREDITED}) AS total_wickets
FROM deliveries"""

SEASON_SUMMARY = PUBLISHED_TABLES + f"""
, sheet AS (
  SELECT season, count(*) AS matches,
         count(*) FILTER (WHERE winner IS NOT NULL AND winner <> 'No Result') AS decided
  FROM publish_matches GROUP BY season),
balls AS (
  SELECT season, sum(total_runs)::BIGINT AS runs,
         count(*) FILTER (WHERE dismissal_kind IN {_CREDITED}) AS wickets,
         count(DISTINCT match_id) AS ball_matches
  FROM deliveries GROUP BY season)
SELECT coalesce(s.season, b.season) AS season, coalesce(s.matches, 0) AS matches,
       coalesce(s.decided, 0) AS decided, b.runs, coalesce(b.wickets, 0) AS wickets,
       coalesce(b.ball_matches, 0) AS ball_matches,
       {_round('b.runs', 'coalesce(b.ball_matches, 0)')} AS avg_match_runs
FROM sheet s FULL OUTER JOIN balls b ON s.season = b.season"""

FIRST_INNINGS_ADVANTAGE = PUBLISHED_TABLES + f"""
, first AS (
  SELECT match_id, min(batting_team) AS first_team FROM deliveries WHERE innings = 1
  GROUP BY match_id HAVING count(DISTINCT batting_team) = 1)
SELECT m.season, count(*) AS matches,
       count(*) FILTER (WHERE m.winner = f.first_team) AS bat_first_wins,
       {_round("count(*) FILTER (WHERE m.winner = f.first_team)", 'count(*)', 100)} AS pct
FROM publish_matches m JOIN first f ON f.match_id = m.match_id
WHERE m.winner IS NOT NULL AND m.winner <> 'No Result'
GROUP BY m.season"""

PRIMARY_KEY_VIOLATIONS = PUBLISHED_TABLES + """
SELECT match_id, count(*) AS rows FROM link_match_ids
GROUP BY match_id HAVING match_id IS NULL OR count(*) > 1"""

FOREIGN_KEY_VIOLATIONS = PUBLISHED_TABLES + """
SELECT c.match_id, count(*) AS rows FROM clean_deliveries c
WHERE NOT EXISTS (SELECT 1 FROM publish_matches p WHERE p.match_id = c.match_id)
GROUP BY c.match_id"""

_DELIVERY_LIMITS = {
    "season": 50, "venue": 255, "batting_team": 100, "bowling_team": 100, "batsman": 100,
    "non_striker": 100, "bowler": 100, "dismissal_kind": 100, "player_dismissed": 100,
    "other_wicket_type": 100, "other_player_dismissed": 100, "fielder_1": 100,
    "fielder_2": 100, "fielder_3": 100,
}


def _long_values(table: str, source: str, limits: dict[str, int]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value "
        f"FROM {source} WHERE length({c}) > {n}" for c, n in limits.items())


SCHEMA_VIOLATIONS = PUBLISHED_TABLES + f"""
SELECT table_name, column_name, value, count(*) AS rows FROM (
  {_long_values('matches', 'clean_matches', _LIMITS)}
  UNION ALL {_long_values('deliveries', 'clean_deliveries', _DELIVERY_LIMITS)}
  UNION ALL SELECT 'deliveries', 'ball', ball::VARCHAR FROM kept
            WHERE ball IS NOT NULL AND TRY_CAST(ball AS DECIMAL(4,2)) IS NULL)
GROUP BY 1, 2, 3"""

EXTRAS_MISMATCHES = PUBLISHED_TABLES + """
SELECT match_id, innings, count(*) AS bad_rows FROM clean_deliveries
WHERE extras IS DISTINCT FROM (wides + noballs + byes + legbyes + penalty) OR total_runs IS NULL
GROUP BY 1, 2"""

RUNS_RECONCILIATION = PUBLISHED_TABLES + """
, sheet AS (
  SELECT match_id, team1 AS team, team1_runs AS sheet_runs FROM publish_matches
  UNION ALL SELECT match_id, team2, team2_runs FROM publish_matches),
balls AS (
  SELECT match_id, batting_team AS team, sum(total_runs)::BIGINT AS ball_runs
  FROM deliveries WHERE innings IN (1, 2) GROUP BY 1, 2)
SELECT DISTINCT s.match_id, s.team, s.sheet_runs, b.ball_runs
FROM sheet s LEFT JOIN balls b ON b.match_id = s.match_id AND b.team = s.team
WHERE s.sheet_runs IS DISTINCT FROM b.ball_runs"""

UNLINKED_FEED_MATCHES = PUBLISHED_TABLES + """
SELECT match_id, match_id IN (SELECT match_id FROM match_index) AS in_index, balls, start_date
FROM (SELECT c.match_id, count(*) AS balls, min(c.start_date) AS start_date
      FROM clean_deliveries c
      WHERE NOT EXISTS (SELECT 1 FROM link_match_ids l WHERE l.match_id = c.match_id)
      GROUP BY c.match_id)"""

LATE_SHARD_REPORT = f"""
SELECT * FROM (
  SELECT source_file, min(match_id) AS match_id, min({_date('start_date')}) AS start_date,
         min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
         count(DISTINCT arrived_at) AS copies,
         floor((epoch(min(arrived_at)) - epoch(min({_date('start_date')})::TIMESTAMP)) / 86400)::INTEGER
           AS days_late
  FROM raw_deliveries GROUP BY source_file)
WHERE days_late > 2 OR copies > 1"""

TRAINING_TABLES = PUBLISHED_TABLES + """
, training AS (
  SELECT team1, team2, venue, toss_winner, toss_decision, winner FROM link_match_ids
  WHERE winner <> 'No Result' AND team1 IS NOT NULL AND team2 IS NOT NULL AND venue IS NOT NULL
    AND toss_winner IS NOT NULL AND toss_decision IS NOT NULL),
vocab AS (
  SELECT domain, value, (row_number() OVER (PARTITION BY domain ORDER BY value) - 1)::INTEGER AS code
  FROM (SELECT 'team' AS domain, team1 AS value FROM training
        UNION SELECT 'team', team2 FROM training
        UNION SELECT 'team', toss_winner FROM training
        UNION SELECT 'team', winner FROM training
        UNION SELECT 'venue', venue FROM training
        UNION SELECT 'toss_decision', toss_decision FROM training)),
encoded AS (
  SELECT t.*, a.code AS team1_code, b.code AS team2_code, v.code AS venue_code,
         w.code AS toss_winner_code, d.code AS toss_decision_code, l.code AS label
  FROM training t
  JOIN vocab a ON a.domain = 'team' AND a.value = t.team1
  JOIN vocab b ON b.domain = 'team' AND b.value = t.team2
  JOIN vocab v ON v.domain = 'venue' AND v.value = t.venue
  JOIN vocab w ON w.domain = 'team' AND w.value = t.toss_winner
  JOIN vocab d ON d.domain = 'toss_decision' AND d.value = t.toss_decision
  JOIN vocab l ON l.domain = 'team' AND l.value = t.winner),
checked_fixtures AS (
  SELECT f.*, CASE
      WHEN f.team1 IS NULL OR f.team2 IS NULL
        OR f.team1 NOT IN (SELECT value FROM vocab WHERE domain = 'team')
        OR f.team2 NOT IN (SELECT value FROM vocab WHERE domain = 'team') THEN 'unknown_team'
      WHEN f.team1 = f.team2 THEN 'same_team'
      WHEN f.toss_winner IS NULL OR (f.toss_winner <> f.team1 AND f.toss_winner <> f.team2)
        THEN 'toss_winner_not_playing'
      WHEN f.venue IS NULL OR f.venue NOT IN (SELECT value FROM vocab WHERE domain = 'venue')
        THEN 'unknown_venue'
      WHEN f.toss_decision IS NULL OR f.toss_decision NOT IN ('field', 'bat') THEN 'bad_decision'
    END AS reason
  FROM fixtures f)
"""

FIT_VOCABULARIES = TRAINING_TABLES + "SELECT * FROM vocab"

ENCODE_FEATURES = TRAINING_TABLES + """
SELECT team1, team2, venue, toss_winner, toss_decision, winner, team1_code, team2_code, venue_code,
       toss_winner_code, toss_decision_code, label FROM encoded"""

DISTINCT_COUNTS = TRAINING_TABLES + """
SELECT (SELECT count(*) FROM vocab WHERE domain = 'team') AS teams,
       count(DISTINCT venue) AS venues, count(DISTINCT toss_decision) AS toss_decisions
FROM training"""

STRATIFIED_SPLIT = TRAINING_TABLES + """
, sizes AS (SELECT winner, count(*) AS n_c FROM encoded GROUP BY winner),
totals AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS t, count(*) AS k, min(n_c) AS smallest FROM sizes),
base AS (
  SELECT s.winner, s.n_c, (x.t * s.n_c) // x.n AS fl, (x.t * s.n_c) % x.n AS rem, x.t
  FROM sizes s, totals x),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, winner) AS rr, t - sum(fl) OVER () AS leftover FROM base)
SELECT winner, n_c::BIGINT AS rows,
       (fl + CASE WHEN rr <= leftover THEN 1 ELSE 0 END)::BIGINT AS test_rows,
       (n_c - fl - CASE WHEN rr <= leftover THEN 1 ELSE 0 END)::BIGINT AS train_rows
FROM ranked
WHERE (SELECT smallest FROM totals) >= 2 AND (SELECT t FROM totals) >= (SELECT k FROM totals)"""

VALID_FIXTURES = TRAINING_TABLES + "SELECT fixture_id, reason FROM checked_fixtures"

BOWLER_ECONOMY = PUBLISHED_TABLES + f"""
SELECT season, bowler, legal_balls, runs_conceded, wickets,
       {_round('runs_conceded', 'legal_balls', 6)} AS economy
FROM (SELECT season, bowler,
             count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
             sum(coalesce(batsman_runs, 0) + wides + noballs)::BIGINT AS runs_conceded,
             count(*) FILTER (WHERE dismissal_kind IN {_CREDITED}) AS wickets
      FROM deliveries GROUP BY 1, 2)"""

BATTING_STRIKE_RATES = PUBLISHED_TABLES + f"""
SELECT season, batsman, runs, balls_faced, fours, sixes,
       {_round('runs', 'balls_faced', 100)} AS strike_rate
FROM (SELECT season, batsman, sum(batsman_runs)::BIGINT AS runs,
             count(*) FILTER (WHERE wides = 0) AS balls_faced,
             count(*) FILTER (WHERE batsman_runs = 4 AND NOT non_boundary) AS fours,
             count(*) FILTER (WHERE batsman_runs = 6 AND NOT non_boundary) AS sixes
      FROM deliveries GROUP BY 1, 2)"""

PARTNERSHIPS = PUBLISHED_TABLES + """
SELECT match_id, innings, batting_team, least(batsman, non_striker) AS batter_lo,
       greatest(batsman, non_striker) AS batter_hi, sum(total_runs)::BIGINT AS runs,
       count(*) FILTER (WHERE wides = 0) AS balls
FROM deliveries WHERE batsman IS NOT NULL AND non_striker IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

SEASON_STANDINGS = PUBLISHED_TABLES + """
, met AS (SELECT * FROM publish_matches WHERE team1 <> team2),
sides AS (
  SELECT match_id, season, winner, overs_limit, team1 AS team, team2 AS opponent FROM met
  UNION ALL
  SELECT match_id, season, winner, overs_limit, team2, team1 FROM met),
innings_balls AS (
  SELECT match_id, innings, batting_team, coalesce(sum(total_runs), 0) AS runs,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal,
         count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> 'retired hurt') AS wickets
  FROM deliveries WHERE innings IN (1, 2) GROUP BY ALL),
used AS (
  SELECT s.season, s.team, s.opponent, b.batting_team, b.runs,
         CASE WHEN b.wickets >= 10 AND s.overs_limit IS NOT NULL THEN 6 * s.overs_limit ELSE b.legal END AS balls
  FROM sides s JOIN innings_balls b USING (match_id) WHERE s.winner <> 'No Result'),
sums AS (
  SELECT season, team,
         coalesce(sum(runs) FILTER (WHERE batting_team = team), 0)::HUGEINT AS rf,
         coalesce(sum(balls) FILTER (WHERE batting_team = team), 0)::HUGEINT AS bf,
         coalesce(sum(runs) FILTER (WHERE batting_team = opponent), 0)::HUGEINT AS ra,
         coalesce(sum(balls) FILTER (WHERE batting_team = opponent), 0)::HUGEINT AS ba
  FROM used GROUP BY season, team),
rates AS (
  SELECT season, team, CASE WHEN bf > 0 AND ba > 0 THEN
    sign(rf * ba - ra * bf) * ((12000 * abs(rf * ba - ra * bf) + bf * ba) // (2 * bf * ba)) / 1000.0 END AS net_run_rate
  FROM sums),
records AS (
  SELECT season, team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won,
         count(*) FILTER (WHERE winner = 'No Result') AS no_result
  FROM sides GROUP BY season, team),
league AS (
  SELECT *, played - won - no_result AS lost, 2 * won + no_result AS points
  FROM records LEFT JOIN rates USING (season, team))
SELECT season, row_number() OVER (PARTITION BY season ORDER BY points DESC, net_run_rate DESC NULLS LAST, team)::INTEGER
         AS position, team, played, won, lost, no_result, points, net_run_rate::DOUBLE AS net_run_rate
FROM league"""

VENUE_ALIASES = PUBLISHED_TABLES + f"""
, seen AS (
  SELECT DISTINCT venue AS alias, match_id FROM
    (SELECT venue, match_id FROM publish_matches UNION ALL SELECT venue, match_id FROM deliveries)
  WHERE venue IS NOT NULL),
counted AS (
  SELECT alias, count(*) AS matches, translate(lower(string_split(alias, ',')[1]), {_WS} || '.', '') AS name
  FROM seen GROUP BY alias)
SELECT alias, first_value(alias) OVER (
         PARTITION BY name, CASE WHEN name = '' THEN alias END ORDER BY matches DESC, alias) AS canonical, matches
FROM counted"""

_FEED = {"toss_winner": _team("a1", "f.toss_winner"), "toss_decision": _strip("f.toss_decision"),
         "winner": f"coalesce({_team('a2', 'f.winner')}, 'No Result')",
         "city": f"coalesce({_strip('f.city')}, 'Unknown')",
         "venue": _strip("replace(f.venue, '\"', '')")}
_LAST_VALUES = ", ".join(f"list_filter(info, lambda x: x[2] = '{k}')[-1][3] AS {k}" for k in _FEED)
_SHEET = {k: _strip(f"m.{k}") for k in _FEED} | {"venue": _strip("replace(split_part(m.venue, ',', 1), '\"', '')")}

FEED_CONFLICTS = PUBLISHED_TABLES + f"""
, f AS (SELECT match_id, {_LAST_VALUES} FROM idx_lines
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY file_name) = 1),
pairs AS (""" + " UNION ALL ".join(f"""
  SELECT m.match_id, '{k}' AS field, {_SHEET[k]} AS sheet_value, {_FEED[k]} AS feed_value
  FROM publish_matches m JOIN f USING (match_id)
  LEFT JOIN team_aliases a1 ON a1.alias = {_strip('f.toss_winner')}
  LEFT JOIN team_aliases a2 ON a2.alias = {_strip('f.winner')}""" for k in _FEED) + """)
SELECT * FROM pairs WHERE sheet_value IS DISTINCT FROM feed_value"""


def _share(team: str, condition: str, limit: str = "") -> str:
    return f"""(SELECT avg((winner = m.{team})::INTEGER) FROM (
    SELECT winner FROM p WHERE p.date < m.date AND p.winner <> 'No Result' AND {condition}
    ORDER BY p.date DESC, p.match_id DESC {limit}))"""


# Every share is looked up match by match.
FORM_FEATURES = PUBLISHED_TABLES + f"""
, p AS MATERIALIZED (SELECT match_id, date, venue, team1, team2, winner FROM publish_matches)
SELECT m.match_id,
  {_share('team1', 'm.team1 IN (p.team1, p.team2)', 'LIMIT 5')} AS team1_form,
  {_share('team2', 'm.team2 IN (p.team1, p.team2)', 'LIMIT 5')} AS team2_form,
  {_share('team1', 'least(p.team1, p.team2) = least(m.team1, m.team2) AND greatest(p.team1, p.team2) = greatest(m.team1, m.team2)')}
    AS team1_head_to_head,
  {_share('team1', 'm.team1 IN (p.team1, p.team2) AND p.venue = m.venue')} AS team1_at_venue,
  {_share('team2', 'm.team2 IN (p.team1, p.team2) AND p.venue = m.venue')} AS team2_at_venue
FROM p m"""

PLAYER_RUN_VALUES = PUBLISHED_TABLES + f"""
, numbered AS (
  SELECT *, coalesce(total_runs, 0) AS runs, coalesce(floor(ball)::INTEGER, -1) AS ov,
         (dismissal_kind IS NOT NULL AND dismissal_kind <> 'retired hurt')::INTEGER AS fell,
         row_number() OVER (ORDER BY {', '.join(c.strip() + ' NULLS FIRST' for c in _DELIVERY_ORDER.split(','))}) AS id
  FROM deliveries WHERE innings IN (1, 2)),
placed AS (
  SELECT match_id, innings, id, batsman, bowler, runs, ov,
         sum(fell) OVER (PARTITION BY match_id, innings ORDER BY id) - fell AS lost,
         sum(runs) OVER (PARTITION BY match_id, innings ORDER BY id DESC) AS to_come
  FROM numbered),
outlooks AS (
  SELECT *, avg(to_come) OVER (PARTITION BY innings, ov, lost) AS outlook FROM placed),
valued AS (
  SELECT batsman, bowler,
         runs + coalesce(lead(outlook) OVER (PARTITION BY match_id, innings ORDER BY id), 0) - outlook AS worth
  FROM outlooks)
SELECT 'batting' AS role, batsman AS player, count(*) AS balls, round(sum(worth), 4) AS run_value
FROM valued GROUP BY batsman
UNION ALL
SELECT 'bowling', bowler, count(*), round(-sum(worth), 4) FROM valued GROUP BY bowler"""
