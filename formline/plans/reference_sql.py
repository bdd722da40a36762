"""Reference SQL (DuckDB dialect) for the feed jobs.

Each constant states, as one query over the raw tables registered as views
under their own names, what a job returns.  The tests run them in DuckDB and
compare with the Spark jobs; the shared common-table expressions below are
composed into the per-job statements.
"""

# Lines with their parsed date and rejection reason.
_CLASSIFIED_LINES = r"""
hdr AS (
  SELECT delivery_id,
         list_filter(['Date','HomeTeam','AwayTeam','FTHG','FTAG','FTR'],
                     lambda c: NOT list_contains(header_columns, c)) AS missing
  FROM season_files
), trimmed AS (
  SELECT f.*, regexp_replace(f.date_raw, '^\s+|\s+$', '', 'g') AS dt,
         len(h.missing) = 0 AS header_ok
  FROM match_feed f LEFT JOIN hdr h USING (delivery_id)
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$') THEN
      TRY_CAST(
        (CASE WHEN length(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 3)) = 2
              THEN '20' ELSE '' END)
        || regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 3) || '-'
        || lpad(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 2), 2, '0') || '-'
        || lpad(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 1), 2, '0') AS DATE)
    END AS match_date
  FROM trimmed
), classified AS (
  SELECT *,
    CASE WHEN NOT coalesce(header_ok, false) THEN 'missing_column'
         WHEN NOT (date_raw IS NULL OR dt = '') AND match_date IS NULL THEN 'bad_date' END AS reject_reason
  FROM parsed
), versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, home_team, away_team
                                 ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM classified WHERE reject_reason IS NULL) WHERE rn = 1
), match_table AS (
  SELECT source_file, div, regexp_extract(source_file, '(\d{4}_\d{4})\.csv$', 1) AS season,
         match_date, home_team, away_team, home_goals, away_goals, result, loaded_at
  FROM versions
  WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND result IS NOT NULL
)"""

MATCH_TABLE_SQL = "WITH " + _CLASSIFIED_LINES + "\nSELECT * FROM match_table"

QUARANTINE_SQL = "WITH " + _CLASSIFIED_LINES + """
SELECT DISTINCT delivery_id, line_no, source_file, date_raw, reject_reason AS reason
FROM classified WHERE reject_reason IS NOT NULL"""

# Team rows, collisions and rolling form over the match table.
_FORM = _CLASSIFIED_LINES + r""", dated AS (
  SELECT * FROM match_table WHERE match_date IS NOT NULL
), all_sides AS (
  SELECT home_team AS team, match_date FROM dated WHERE home_team IS NOT NULL
  UNION ALL
  SELECT away_team AS team, match_date FROM dated WHERE away_team IS NOT NULL
), collisions AS (
  SELECT team, match_date, count(*) AS match_count FROM all_sides GROUP BY 1, 2 HAVING count(*) >= 2
), kept AS (
  SELECT d.* FROM dated d
  WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.team = d.home_team AND c.match_date = d.match_date)
    AND NOT EXISTS (SELECT 1 FROM collisions c WHERE c.team = d.away_team AND c.match_date = d.match_date)
), team_rows AS (
  SELECT source_file, home_team, away_team, 1 AS is_home, home_team AS team, match_date,
         home_goals AS goals_for, away_goals AS goals_against, result,
         CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
  FROM kept WHERE home_team IS NOT NULL
  UNION ALL
  SELECT source_file, home_team, away_team, 0, away_team, match_date,
         away_goals, home_goals, result,
         CASE result WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 3 END
  FROM kept WHERE away_team IS NOT NULL
), form AS (
  SELECT *,
    CASE WHEN count(points) OVER w = 5 THEN CAST(sum(points) OVER w AS BIGINT) END AS points_last_5,
    CASE WHEN count(goals_for) OVER w = 5 THEN CAST(sum(goals_for) OVER w AS BIGINT) END AS goals_for_last_5,
    CASE WHEN count(goals_against) OVER w = 5 THEN CAST(sum(goals_against) OVER w AS BIGINT) END AS goals_against_last_5,
    CASE WHEN count(points) OVER v = 5 THEN CAST(sum(points) OVER v AS BIGINT) END AS venue_points_last_5
  FROM team_rows
  WINDOW w AS (PARTITION BY team ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         v AS (PARTITION BY team, is_home ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), features AS (
  SELECT k.source_file, k.div, k.match_date, k.home_team, k.away_team, k.home_goals, k.away_goals, k.result,
         h.points_last_5 AS home_points_last_5, a.points_last_5 AS away_points_last_5,
         h.goals_for_last_5 AS home_goals_for_last_5, a.goals_for_last_5 AS away_goals_for_last_5,
         h.goals_against_last_5 AS home_goals_against_last_5, a.goals_against_last_5 AS away_goals_against_last_5,
         h.venue_points_last_5 AS home_home_points_last_5, a.venue_points_last_5 AS away_away_points_last_5
  FROM kept k
  JOIN form h ON h.is_home = 1 AND h.source_file = k.source_file AND h.home_team = k.home_team AND h.away_team = k.away_team
  JOIN form a ON a.is_home = 0 AND a.source_file = k.source_file AND a.home_team = k.home_team AND a.away_team = k.away_team
  WHERE h.points_last_5 IS NOT NULL AND a.points_last_5 IS NOT NULL
    AND h.goals_for_last_5 IS NOT NULL AND a.goals_for_last_5 IS NOT NULL
    AND h.goals_against_last_5 IS NOT NULL AND a.goals_against_last_5 IS NOT NULL
    AND h.venue_points_last_5 IS NOT NULL AND a.venue_points_last_5 IS NOT NULL
)"""

TEAM_MATCH_ROWS_SQL = "WITH " + _FORM + r""",
dated_rows AS (
  SELECT source_file, home_team, away_team, 1 AS is_home, home_team AS team, match_date,
         home_goals AS goals_for, away_goals AS goals_against, result,
         CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
  FROM dated WHERE home_team IS NOT NULL
  UNION ALL
  SELECT source_file, home_team, away_team, 0, away_team, match_date, away_goals, home_goals, result,
         CASE result WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 3 END
  FROM dated WHERE away_team IS NOT NULL
)
SELECT * FROM dated_rows"""

TEAM_DATE_COLLISIONS_SQL = "WITH " + _FORM + "\nSELECT team, match_date, CAST(match_count AS BIGINT) AS match_count FROM collisions"

ROLLING_FORM_SQL = "WITH " + _FORM + """
SELECT team, match_date, is_home, points_last_5, goals_for_last_5, goals_against_last_5 FROM form"""

VENUE_FORM_SQL = "WITH " + _FORM + "\nSELECT team, match_date, is_home, venue_points_last_5 FROM form"

FEATURE_TABLE_SQL = "WITH " + _FORM + "\nSELECT * FROM features"

_REQUIRED = "['Date','HomeTeam','AwayTeam','FTHG','FTAG','FTR']"

SEASON_FILE_VALIDATION_SQL = f"""
SELECT delivery_id, file_name,
       list_filter({_REQUIRED}, lambda c: NOT list_contains(header_columns, c)) AS missing_columns,
       len(list_filter({_REQUIRED}, lambda c: NOT list_contains(header_columns, c))) = 0 AS accepted
FROM season_files"""

SEASON_FILE_LAYOUTS_SQL = f"""
SELECT header_columns, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
       len(list_filter({_REQUIRED}, lambda c: NOT list_contains(header_columns, c))) = 0 AS accepted
FROM season_files GROUP BY header_columns"""

DELIVERY_ROW_RECONCILIATION_SQL = """
WITH l AS (SELECT delivery_id, count(*) AS n, count(DISTINCT line_no) AS d FROM match_feed GROUP BY delivery_id)
SELECT s.delivery_id, s.declared_rows, coalesce(l.n, 0) AS loaded_rows, coalesce(l.d, 0) AS distinct_lines,
       CASE WHEN s.declared_rows IS NULL THEN 'undeclared'
            WHEN s.declared_rows <> coalesce(l.d, 0) THEN 'mismatch'
            WHEN coalesce(l.n, 0) > coalesce(l.d, 0) THEN 'repeated' ELSE 'ok' END AS status
FROM season_files s LEFT JOIN l USING (delivery_id)"""

MATCH_DATE_PARSE_SQL = "WITH " + _CLASSIFIED_LINES + """
SELECT DISTINCT date_raw, match_date,
       CASE WHEN dt = '' THEN 'empty' WHEN match_date IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status
FROM parsed WHERE date_raw IS NOT NULL"""

_ACCEPTED_SCORED = """, scored AS (
  SELECT * FROM classified
  WHERE reject_reason IS NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
)"""

SCORE_CORRECTIONS_SQL = "WITH " + _CLASSIFIED_LINES + _ACCEPTED_SCORED + """, ends AS (
  SELECT DISTINCT source_file, home_team, away_team,
    first_value(home_goals) OVER w AS first_home_goals, first_value(away_goals) OVER w AS first_away_goals,
    last_value(home_goals) OVER w AS final_home_goals, last_value(away_goals) OVER w AS final_away_goals
  FROM scored
  WINDOW w AS (PARTITION BY source_file, home_team, away_team ORDER BY loaded_at, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), n AS (
  SELECT source_file, home_team, away_team, count(*) AS versions
  FROM (SELECT DISTINCT source_file, home_team, away_team, home_goals, away_goals FROM scored)
  GROUP BY ALL
)
SELECT e.source_file, e.home_team, e.away_team, e.first_home_goals, e.first_away_goals,
       e.final_home_goals, e.final_away_goals, n.versions
FROM ends e JOIN n ON e.source_file IS NOT DISTINCT FROM n.source_file
  AND e.home_team IS NOT DISTINCT FROM n.home_team AND e.away_team IS NOT DISTINCT FROM n.away_team
WHERE n.versions > 1"""

RESULT_CODE_CHECK_SQL = "WITH " + _CLASSIFIED_LINES + """
SELECT * FROM (
  SELECT source_file, home_team, away_team, home_goals, away_goals, result,
    CASE WHEN result NOT IN ('H', 'D', 'A') THEN 'unknown_code'
         WHEN result <> CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END
         THEN 'contradicts_score' END AS issue
  FROM match_table) WHERE issue IS NOT NULL"""

LATE_RESULT_ARRIVALS_SQL = "WITH " + _CLASSIFIED_LINES + _ACCEPTED_SCORED + """, arrival AS (
  SELECT source_file, home_team, away_team, min(loaded_at) AS arrival FROM scored GROUP BY ALL
), d AS (
  SELECT m.div, date_diff('day', m.match_date, CAST(a.arrival AS DATE)) AS delay
  FROM match_table m JOIN arrival a ON m.source_file IS NOT DISTINCT FROM a.source_file
    AND m.home_team IS NOT DISTINCT FROM a.home_team AND m.away_team IS NOT DISTINCT FROM a.away_team
  WHERE m.match_date IS NOT NULL
)
SELECT div, count(*) AS results, count(*) FILTER (WHERE delay > 31) AS late_results,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY div"""

RESULT_DISTRIBUTION_SQL = "WITH " + _CLASSIFIED_LINES + """
SELECT div, season, count(*) AS matches,
       count(*) FILTER (WHERE result = 'H') AS home_wins, count(*) FILTER (WHERE result = 'D') AS draws,
       count(*) FILTER (WHERE result = 'A') AS away_wins,
       count(*) FILTER (WHERE result NOT IN ('H', 'D', 'A')) AS other_codes,
       count(*) FILTER (WHERE result = 'H') / count(*) AS home_win_share
FROM match_table GROUP BY div, season"""

OVER_UNDER_RATES_SQL = "WITH " + _CLASSIFIED_LINES + """
SELECT div, season, count(*) AS matches, avg(home_goals + away_goals) AS mean_total_goals,
       avg(CASE WHEN home_goals + away_goals > 2.5 THEN 1.0 ELSE 0.0 END) AS over_share,
       avg(CASE WHEN home_goals >= 1 AND away_goals >= 1 THEN 1.0 ELSE 0.0 END) AS btts_share
FROM match_table GROUP BY div, season"""

COUNTRY_SUMMARY_SQL = "WITH " + _CLASSIFIED_LINES + """, mc AS (
  SELECT c.country, m.* FROM match_table m JOIN competitions c USING (div)
), per AS (
  SELECT country, count(*) AS matches, count(*) FILTER (WHERE result = 'H') AS home_wins FROM mc GROUP BY country
), t AS (
  SELECT country, count(DISTINCT team) AS teams FROM (
    SELECT country, home_team AS team FROM mc UNION ALL SELECT country, away_team FROM mc
  ) WHERE team IS NOT NULL GROUP BY country
), dv AS (SELECT country, count(*) AS divisions FROM competitions GROUP BY country)
SELECT k.country, k.country_name, k.region, coalesce(dv.divisions, 0) AS divisions,
       coalesce(per.matches, 0) AS matches, coalesce(t.teams, 0) AS teams,
       CASE WHEN coalesce(per.matches, 0) > 0 THEN per.home_wins / per.matches END AS home_win_share
FROM countries k LEFT JOIN dv USING (country) LEFT JOIN per USING (country) LEFT JOIN t USING (country)"""

_LABELLED = """, labelled AS (
  SELECT *, CASE WHEN match_date < DATE '2023-08-01' THEN 'train' ELSE 'test' END AS split
  FROM features WHERE result IN ('H', 'D', 'A')
)"""

GOAL_LABELS_SQL = "WITH " + _FORM + """
SELECT source_file, home_team, away_team, home_goals + away_goals AS total_goals,
       CASE WHEN home_goals + away_goals > 2.5 THEN 1 ELSE 0 END AS over_2_5,
       CASE WHEN home_goals >= 1 AND away_goals >= 1 THEN 1 ELSE 0 END AS btts
FROM features"""

CHRONOLOGICAL_SPLIT_COUNTS_SQL = "WITH " + _FORM + _LABELLED + """, grid AS (
  SELECT * FROM (VALUES ('train'), ('test')) s(split), (VALUES ('A'), ('D'), ('H')) r(result)
)
SELECT g.split, g.result, count(l.result) AS rows
FROM grid g LEFT JOIN labelled l ON l.split = g.split AND l.result = g.result
GROUP BY g.split, g.result"""

FEATURE_STAGE_COUNTS_SQL = "WITH " + _FORM + _LABELLED + """, lines AS (SELECT div, count(*) AS lines FROM match_feed GROUP BY div),
m AS (SELECT div, count(*) AS matches FROM match_table GROUP BY div),
u AS (SELECT div, count(*) AS usable FROM features GROUP BY div),
s AS (SELECT div, count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'test') AS test
      FROM labelled GROUP BY div)
SELECT lines.div, lines.lines, coalesce(m.matches, 0) AS matches, coalesce(u.usable, 0) AS usable,
       coalesce(s.train, 0) AS train, coalesce(s.test, 0) AS test
FROM lines LEFT JOIN m USING (div) LEFT JOIN u USING (div) LEFT JOIN s USING (div)"""

_FEATURE_ORDER = [
    "home_points_last_5", "away_points_last_5", "home_goals_for_last_5", "away_goals_for_last_5",
    "home_goals_against_last_5", "away_goals_against_last_5", "home_home_points_last_5", "away_away_points_last_5",
]

FEATURE_SCALER_STATS_SQL = "WITH " + _FORM + _LABELLED + ", st AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS sd FROM labelled WHERE split = 'train'"
    for i, f in enumerate(_FEATURE_ORDER)
) + """
)
SELECT CAST(position AS INTEGER) AS position, feature, mean, sd, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM st"""

STANDARDIZED_FEATURES_SQL = "WITH " + _FORM + _LABELLED + ", st AS (\n  SELECT " + ", ".join(
    f"avg({f}) AS m{i}, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s{i}"
    for i, f in enumerate(_FEATURE_ORDER)
) + " FROM labelled WHERE split = 'train'\n)\nSELECT source_file, home_team, away_team, split, " + ", ".join(
    f"({f} - m{i}) / s{i} AS z{i + 1}" for i, f in enumerate(_FEATURE_ORDER)
) + "\nFROM labelled, st"

FEATURE_MEANS_BY_SEASON_SQL = "WITH " + _FORM + ", long AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT CAST(year(match_date) - CASE WHEN month(match_date) < 8 THEN 1 ELSE 0 END AS INTEGER) AS season_start, "
    f"'{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM features"
    for f in _FEATURE_ORDER
) + """
)
SELECT season_start, feature, count(*) AS rows, avg(value) AS mean, stddev_pop(value) AS sd
FROM long GROUP BY season_start, feature"""

_LATEST = """, latest AS (
  SELECT team, side, snapshot_date, points_last_5, goals_for_last_5, goals_against_last_5, venue_points_last_5 FROM (
    SELECT home_team AS team, 'home' AS side, match_date AS snapshot_date, home_points_last_5 AS points_last_5,
           home_goals_for_last_5 AS goals_for_last_5, home_goals_against_last_5 AS goals_against_last_5,
           home_home_points_last_5 AS venue_points_last_5,
           row_number() OVER (PARTITION BY home_team ORDER BY match_date DESC) AS rn
    FROM features
    UNION ALL
    SELECT away_team, 'away', match_date, away_points_last_5, away_goals_for_last_5, away_goals_against_last_5,
           away_away_points_last_5, row_number() OVER (PARTITION BY away_team ORDER BY match_date DESC)
    FROM features
  ) WHERE rn = 1
), req AS (
  SELECT r.request_id, r.home_team, r.away_team, h.snapshot_date AS home_snapshot, a.snapshot_date AS away_snapshot,
         h.points_last_5 AS home_points_last_5, a.points_last_5 AS away_points_last_5,
         h.goals_for_last_5 AS home_goals_for_last_5, a.goals_for_last_5 AS away_goals_for_last_5,
         h.goals_against_last_5 AS home_goals_against_last_5, a.goals_against_last_5 AS away_goals_against_last_5,
         h.venue_points_last_5 AS home_home_points_last_5, a.venue_points_last_5 AS away_away_points_last_5,
         h.team IS NOT NULL AS home_known, a.team IS NOT NULL AS away_known,
         CASE WHEN r.home_team IS NULL OR r.away_team IS NULL THEN 'missing_team'
              WHEN r.home_team = r.away_team THEN 'same_team'
              WHEN h.team IS NULL OR a.team IS NULL THEN 'no_history' ELSE 'ok' END AS status
  FROM fixture_requests r
  LEFT JOIN latest h ON h.side = 'home' AND h.team = r.home_team
  LEFT JOIN latest a ON a.side = 'away' AND a.team = r.away_team
)"""

LATEST_VENUE_FORM_SQL = "WITH " + _FORM + _LATEST + "\nSELECT * FROM latest"

FIXTURE_REQUEST_VALIDATION_SQL = "WITH " + _FORM + _LATEST + "\nSELECT request_id, home_known, away_known, status FROM req"

FIXTURE_INPUTS_SQL = "WITH " + _FORM + _LATEST + """
SELECT request_id, home_snapshot, away_snapshot, home_points_last_5, away_points_last_5,
       home_goals_for_last_5, away_goals_for_last_5, home_goals_against_last_5, away_goals_against_last_5,
       home_home_points_last_5, away_away_points_last_5
FROM req WHERE status = 'ok'"""

FORM_COMPARISON_SQL = "WITH " + _FORM + _LATEST + """
SELECT request_id, 'Points (Last 5)' AS metric, home_points_last_5 AS home_value, away_points_last_5 AS away_value FROM req WHERE status = 'ok'
UNION ALL SELECT request_id, 'Goals Scored (Last 5)', home_goals_for_last_5, away_goals_for_last_5 FROM req WHERE status = 'ok'
UNION ALL SELECT request_id, 'Goals Conceded (Last 5)', home_goals_against_last_5, away_goals_against_last_5 FROM req WHERE status = 'ok'
UNION ALL SELECT request_id, 'Venue Form Points', home_home_points_last_5, away_away_points_last_5 FROM req WHERE status = 'ok'"""

TEAM_LIST_SQL = "WITH " + _FORM + """
SELECT team, CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position
FROM (SELECT DISTINCT home_team AS team FROM features)"""

CANDIDATE_FIXTURES_SQL = "WITH " + _FORM + _LATEST + """, dt AS (SELECT DISTINCT div, home_team AS team FROM features)
SELECT h.div, h.team AS home_team, a.team AS away_team,
       EXISTS (SELECT 1 FROM latest l WHERE l.side = 'away' AND l.team = a.team) AS scorable
FROM dt h JOIN dt a ON h.div = a.div AND h.team <> a.team"""

FORM_SNAPSHOT_AS_OF_SQL = "WITH " + _FORM + """, before AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date DESC) AS rn,
         row_number() OVER (PARTITION BY team, is_home ORDER BY match_date DESC) AS rv
  FROM team_rows WHERE match_date < DATE '2026-01-15'
)
SELECT team, max(match_date) AS last_match,
  CASE WHEN count(points) FILTER (WHERE rn <= 5) = 5 THEN CAST(sum(points) FILTER (WHERE rn <= 5) AS BIGINT) END AS points_last_5,
  CASE WHEN count(goals_for) FILTER (WHERE rn <= 5) = 5 THEN CAST(sum(goals_for) FILTER (WHERE rn <= 5) AS BIGINT) END AS goals_for_last_5,
  CASE WHEN count(goals_against) FILTER (WHERE rn <= 5) = 5 THEN CAST(sum(goals_against) FILTER (WHERE rn <= 5) AS BIGINT) END AS goals_against_last_5,
  CASE WHEN count(points) FILTER (WHERE is_home = 1 AND rv <= 5) = 5 THEN CAST(sum(points) FILTER (WHERE is_home = 1 AND rv <= 5) AS BIGINT) END AS home_points_last_5,
  CASE WHEN count(points) FILTER (WHERE is_home = 0 AND rv <= 5) = 5 THEN CAST(sum(points) FILTER (WHERE is_home = 0 AND rv <= 5) AS BIGINT) END AS away_points_last_5
FROM before GROUP BY team"""

FEATURE_DROP_REASONS_SQL = "WITH " + _FORM + """, flagged AS (
  SELECT m.source_file, m.home_team, m.away_team, m.match_date,
    m.match_date IS NULL AS no_date,
    (m.home_team IS NULL OR m.away_team IS NULL) AS no_team,
    EXISTS (SELECT 1 FROM collisions c WHERE c.team = m.home_team AND c.match_date = m.match_date)
      OR EXISTS (SELECT 1 FROM collisions c WHERE c.team = m.away_team AND c.match_date = m.match_date) AS collides
  FROM match_table m
), hist AS (
  SELECT source_file, home_team, away_team, is_home,
    count(*) OVER (PARTITION BY team ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prior_rows,
    count(*) OVER (PARTITION BY team, is_home ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prior_venue
  FROM team_rows
)
SELECT f.source_file, f.home_team, f.away_team, f.match_date,
  CASE WHEN f.no_date THEN 'null_date' WHEN f.no_team THEN 'null_team' WHEN f.collides THEN 'collision'
       WHEN h.prior_rows < 5 OR h.prior_venue < 5 THEN 'home_history'
       WHEN a.prior_rows < 5 OR a.prior_venue < 5 THEN 'away_history'
       ELSE 'unknown_result' END AS reason
FROM flagged f
LEFT JOIN hist h ON h.is_home = 1 AND h.source_file = f.source_file AND h.home_team = f.home_team AND h.away_team = f.away_team
LEFT JOIN hist a ON a.is_home = 0 AND a.source_file = f.source_file AND a.home_team = f.home_team AND a.away_team = f.away_team
WHERE NOT EXISTS (SELECT 1 FROM features x WHERE x.source_file = f.source_file
                  AND x.home_team = f.home_team AND x.away_team = f.away_team)"""

TEAM_NAME_VARIANTS_SQL = "WITH " + _CLASSIFIED_LINES + """, sides AS (
  SELECT home_team AS team FROM match_table WHERE home_team IS NOT NULL
  UNION ALL
  SELECT away_team FROM match_table WHERE away_team IS NOT NULL AND away_team IS DISTINCT FROM home_team
), counts AS (SELECT team, count(*) AS matches FROM sides GROUP BY team),
keyed AS (SELECT lower(trim(nfc_normalize(team))) AS name_key, team, matches FROM counts)
SELECT name_key, team, matches FROM keyed
WHERE name_key IN (SELECT name_key FROM keyed GROUP BY name_key HAVING count(*) >= 2)"""

DIVISION_FORM_TABLE_SQL = "WITH " + _FORM + """, sides AS (
  SELECT div, season, match_date, home_team AS team, home_goals AS gf, away_goals AS ga,
         CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS p
  FROM dated WHERE home_team IS NOT NULL
  UNION ALL
  SELECT div, season, match_date, away_team, away_goals, home_goals,
         CASE result WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 3 END
  FROM dated WHERE away_team IS NOT NULL
), tables AS (
  SELECT d.div, d.season, d.match_date, t.team, count(s.team) AS played,
         count(*) FILTER (s.p = 3) AS won, count(*) FILTER (s.p = 1) AS drawn, count(*) FILTER (s.p = 0) AS lost,
         CAST(coalesce(sum(s.gf), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(s.ga), 0) AS BIGINT) AS goals_against,
         CAST(coalesce(sum(s.p), 0) AS BIGINT) AS points
  FROM (SELECT DISTINCT div, season, match_date FROM sides) d
  JOIN (SELECT DISTINCT div, season, team FROM sides) t USING (div, season)
  LEFT JOIN sides s ON s.div = d.div AND s.season = d.season AND s.team = t.team AND s.match_date <= d.match_date
  GROUP BY ALL
)
SELECT div, season, match_date, team,
       CAST(rank() OVER (PARTITION BY div, season, match_date ORDER BY points DESC, goals_for - goals_against DESC) AS INT) AS position,
       played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference, points,
       max(played) OVER (PARTITION BY div, season, match_date) - played AS games_behind
FROM tables"""
