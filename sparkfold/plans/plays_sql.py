"""DuckDB statements that state the results of the play and dimension reports.

They serve as independent checks of the Spark plans in ``plays`` and ``dimensions``.
clean(x) is spelled out as
regexp_replace(replace(coalesce(x, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g').
"""

from sparkfold.plans import mart_exports

LOAD_PLAYS_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(id_date, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
         regexp_replace(replace(coalesce(id_time, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_id,
         regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         regexp_replace(replace(coalesce(location_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location_id,
         regexp_replace(replace(coalesce(source_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source_id,
         regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         regexp_replace(replace(coalesce(device_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device_id,
         replace(regexp_replace(replace(coalesce(duration_sec, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS dur,
         n_streams,
         replace(regexp_replace(replace(coalesce(revenue_usd, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS rev,
         n_valid_streams, logged_at
  FROM plays
), m AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS play_date,
    CASE WHEN dur = '' THEN 0.0 WHEN regexp_full_match(dur, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dur AS DOUBLE) END AS duration_sec,
    CASE WHEN rev = '' THEN 0.0 WHEN regexp_full_match(rev, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rev AS DOUBLE) END AS revenue_usd
  FROM c
)
SELECT play_date, time_id, user_id, location_id, source_id, content_id, device_id, duration_sec,
       n_streams, revenue_usd, n_valid_streams, logged_at
FROM m
WHERE user_id <> '' AND content_id <> '' AND duration_sec IS NOT NULL AND revenue_usd IS NOT NULL
"""

PLAYS_QUARANTINE_SQL = r"""
WITH c AS (
  SELECT *,
    regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
    regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k,
    replace(regexp_replace(replace(coalesce(duration_sec, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS dur,
    replace(regexp_replace(replace(coalesce(revenue_usd, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS rev
  FROM plays
), r AS (
  SELECT *,
    CASE WHEN u = '' THEN 'empty_user'
         WHEN k = '' THEN 'empty_content'
         WHEN NOT (dur = '' OR regexp_full_match(dur, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_duration'
         WHEN NOT (rev = '' OR regexp_full_match(rev, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_revenue'
    END AS reason
  FROM c
)
SELECT id_date, id_time, user_id, location_id, source_id, content_id, device_id, duration_sec,
       n_streams, revenue_usd, n_valid_streams, logged_at, reason
FROM r WHERE reason IS NOT NULL
"""

PLAYS_REJECTS_BY_REASON_SQL = (
    "SELECT reason, count(*) AS n FROM (" + PLAYS_QUARANTINE_SQL + ") q GROUP BY 1")

_GENRES_CTE = r"""
g AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         max(regexp_replace(replace(coalesce(genre, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS genre
  FROM tracks GROUP BY 1
)"""

_PLAY_CONTENT_CTE = r"""
p AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         n_valid_streams
  FROM plays
)"""

PLAYS_BY_CONTENT_SQL = "WITH" + _GENRES_CTE + "," + _PLAY_CONTENT_CTE + r"""
SELECT p.content_id, g.genre, count(*) AS plays
FROM p JOIN g ON p.content_id = g.content_id
WHERE p.content_id <> ''
GROUP BY 1, 2
"""

PLAYS_BY_GENRE_SQL = "WITH" + _GENRES_CTE + "," + _PLAY_CONTENT_CTE + r"""
SELECT g.genre, count(*) AS plays
FROM p JOIN g ON p.content_id = g.content_id
WHERE p.content_id <> ''
GROUP BY 1
"""

VALID_PLAY_SHARE_BY_GENRE_SQL = "WITH" + _GENRES_CTE + "," + _PLAY_CONTENT_CTE + r"""
SELECT g.genre, count(*) AS plays, CAST(sum(p.n_valid_streams) AS BIGINT) AS valid,
       CAST(sum(p.n_valid_streams) AS DOUBLE) / count(*) AS share
FROM p JOIN g ON p.content_id = g.content_id
WHERE p.content_id <> ''
GROUP BY 1
"""

TOP_TRACKS_SQL = "WITH" + _PLAY_CONTENT_CTE + r""",
n AS (
  SELECT content_id, count(*) AS plays FROM p WHERE content_id <> '' GROUP BY 1
), top AS (
  SELECT content_id, plays, row_number() OVER (ORDER BY plays DESC, content_id ASC) AS rank FROM n
), t AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         max(title) AS title
  FROM tracks GROUP BY 1
)
SELECT CAST(top.rank AS INTEGER) AS rank, top.content_id, t.title, top.plays
FROM top LEFT JOIN t ON top.content_id = t.content_id
WHERE top.rank <= 10
"""

_DATED_USERS_CTE = r"""
c AS (
  SELECT regexp_replace(replace(coalesce(id_date, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
         regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id
  FROM plays
), p AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS play_date
  FROM c
)"""

PLAYS_PER_DAY_SQL = "WITH" + _DATED_USERS_CTE + r"""
SELECT play_date, count(*) AS plays, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM p WHERE play_date IS NOT NULL GROUP BY 1
"""

_USER_DIMS_CTE = r"""
l AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         max(regexp_replace(replace(coalesce(signup_country, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country
  FROM listeners GROUP BY 1
), b AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         max(regexp_replace(replace(coalesce(age_band, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS age_band
  FROM listener_profiles GROUP BY 1
)"""

AVG_REVENUE_BY_COUNTRY_AGE_SQL = "WITH" + _USER_DIMS_CTE + r""",
c AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         replace(regexp_replace(replace(coalesce(revenue_usd, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS rev
  FROM plays
), p AS (
  SELECT user_id,
    CASE WHEN rev = '' THEN 0.0 WHEN regexp_full_match(rev, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(rev AS DOUBLE) END AS revenue
  FROM c
)
SELECT l.country, b.age_band, avg(p.revenue) AS avg_revenue
FROM p JOIN l ON p.user_id = l.user_id JOIN b ON p.user_id = b.user_id
WHERE p.user_id <> '' AND p.revenue IS NOT NULL AND l.country <> 'Inconnu' AND b.age_band <> 'Inconnu'
GROUP BY 1, 2
"""

AVG_DURATION_BY_COUNTRY_AGE_GENRE_SQL = "WITH" + _USER_DIMS_CTE + "," + _GENRES_CTE + r""",
c AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         replace(regexp_replace(replace(coalesce(duration_sec, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS dur
  FROM plays
), p AS (
  SELECT user_id, content_id,
    CASE WHEN dur = '' THEN 0.0 WHEN regexp_full_match(dur, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(dur AS DOUBLE) END AS duration
  FROM c
)
SELECT l.country, b.age_band, g.genre, avg(p.duration) AS avg_duration
FROM p JOIN g ON p.content_id = g.content_id JOIN l ON p.user_id = l.user_id JOIN b ON p.user_id = b.user_id
WHERE p.user_id <> '' AND p.content_id <> '' AND p.duration IS NOT NULL
  AND l.country <> 'Inconnu' AND b.age_band <> 'Inconnu' AND g.genre <> 'Inconnu'
GROUP BY 1, 2, 3
"""

GRID_STAR_JOIN_SQL = "WITH" + _USER_DIMS_CTE + "," + _GENRES_CTE + r""",
p AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         id_date, logged_at
  FROM plays
)
SELECT p.user_id, p.content_id, p.id_date, p.logged_at, g.genre, l.country AS signup_country
FROM p JOIN g ON p.content_id = g.content_id JOIN l ON p.user_id = l.user_id
WHERE p.user_id <> '' AND p.content_id <> ''
"""

UNIQUE_LISTENERS_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         username,
         regexp_replace(replace(coalesce(signup_country, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS signup_country,
         signup_date
  FROM listeners
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_country DESC NULLS LAST,
                               username DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM c WHERE user_id <> ''
)
SELECT user_id, username, signup_country, signup_date FROM r WHERE rn = 1
"""

UNIQUE_TRACKS_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         title, artist, content_type,
         regexp_replace(replace(coalesce(genre, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM tracks
), r AS (
  SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY genre DESC NULLS LAST, title DESC NULLS LAST,
                               artist DESC NULLS LAST, content_type DESC NULLS LAST) AS rn
  FROM c WHERE content_id <> ''
)
SELECT content_id, title, artist, content_type, genre FROM r WHERE rn = 1
"""

LISTENER_PROFILE_LATEST_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         snapshot_date, age, age_band, tier, listening_hours
  FROM listener_profiles
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC NULLS LAST,
                               age_band DESC NULLS LAST, age DESC NULLS LAST, tier DESC NULLS LAST,
                               listening_hours DESC NULLS LAST) AS rn
  FROM c WHERE user_id <> ''
)
SELECT user_id, snapshot_date, age, age_band, tier, listening_hours FROM r WHERE rn = 1
"""

DIMENSION_KEY_CONFLICTS_SQL = r"""
WITH k AS (
  SELECT 'listeners' AS dimension,
         regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dim_key,
         regexp_replace(replace(coalesce(signup_country, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM listeners
  UNION ALL
  SELECT 'tracks',
         regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
         regexp_replace(replace(coalesce(genre, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  FROM tracks
)
SELECT dimension, dim_key, count(*) AS n_rows, count(DISTINCT v) AS n_values
FROM k WHERE dim_key <> '' GROUP BY 1, 2 HAVING count(DISTINCT v) > 1
"""

_SPOOL_FIELDS = r"""list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
           lambda x: regexp_replace(replace(x, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"""

PLAYS_BY_LOCATION_COUNTRY_SQL = r"""
WITH l AS (SELECT """ + _SPOOL_FIELDS + r""" AS f FROM exports WHERE file_name = 'mart/locations.csv'),
d AS (SELECT f[1] AS location_id, max(struct_pack(c := f[4], k := f[6])) AS cc FROM l
      WHERE len(f) = 10 AND f[1] <> '' AND f[1] <> 'ID_LOCALISATION' GROUP BY 1),
p AS (
  SELECT regexp_replace(replace(coalesce(location_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location_id,
         regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id
  FROM plays
)
SELECT d.cc.c AS country, d.cc.k AS continent, count(*) AS plays,
       count(DISTINCT CASE WHEN p.user_id <> '' THEN p.user_id END) AS listeners
FROM p JOIN d ON p.location_id = d.location_id GROUP BY 1, 2
"""

REVENUE_BY_DEVICE_TYPE_SQL = r"""
WITH l AS (SELECT """ + _SPOOL_FIELDS + r""" AS f FROM exports WHERE file_name = 'mart/devices.csv'),
d AS (SELECT f[1] AS device_id, max(f[2]) AS device_type FROM l
      WHERE len(f) = 10 AND f[1] <> '' AND f[1] <> 'ID_APPAREIL' GROUP BY 1),
c AS (
  SELECT regexp_replace(replace(coalesce(device_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device_id,
         replace(regexp_replace(replace(coalesce(revenue_usd, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', '.') AS rev
  FROM plays
), p AS (
  SELECT device_id,
    CASE WHEN rev = '' THEN 0.0 WHEN regexp_full_match(rev, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(rev AS DOUBLE) END AS revenue
  FROM c
)
SELECT d.device_type, count(*) AS plays, sum(p.revenue) AS revenue
FROM p JOIN d ON p.device_id = d.device_id WHERE p.revenue IS NOT NULL GROUP BY 1
"""

PLAYS_BY_SOURCE_CATEGORY_SQL = r"""
WITH l AS (SELECT """ + _SPOOL_FIELDS + r""" AS f FROM exports WHERE file_name = 'mart/sources.csv'),
d AS (SELECT f[1] AS source_id, max(struct_pack(t := f[2], c := f[3])) AS tc FROM l
      WHERE len(f) = 10 AND f[1] <> '' AND f[1] <> 'ID_SOURCE' GROUP BY 1),
p AS (
  SELECT regexp_replace(replace(coalesce(source_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source_id
  FROM plays
)
SELECT d.tc.t AS source_type, d.tc.c AS source_category, count(*) AS plays
FROM p JOIN d ON p.source_id = d.source_id GROUP BY 1, 2
"""

LISTENING_HOURS_BY_TIER_SQL = "SELECT tier, count(*) AS listeners, sum(listening_hours) AS total_hours, " \
    "avg(listening_hours) AS avg_hours FROM (" + LISTENER_PROFILE_LATEST_SQL + ") l GROUP BY 1"

PLAYS_BY_HOUR_OF_DAY_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(id_time, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
         regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id
  FROM plays
)
SELECT CAST(substr(t, 3, 2) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM c WHERE regexp_full_match(t, '30([01][0-9]|2[0-3])') GROUP BY 1
"""

LATE_PLAY_SHARE_BY_DAY_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(id_date, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
         regexp_replace(replace(coalesce(id_time, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
         logged_at
  FROM plays
), p AS (
  SELECT t, logged_at,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS play_date
  FROM c
), e AS (
  SELECT play_date, logged_at > CAST(play_date AS TIMESTAMP) + to_hours(CAST(substr(t, 3, 2) AS INTEGER) + 24) AS late
  FROM p WHERE play_date IS NOT NULL AND regexp_full_match(t, '30([01][0-9]|2[0-3])')
)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE late) AS late_plays,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM e GROUP BY 1
"""

TOP_ARTISTS_SQL = r"""
WITH u AS (""" + UNIQUE_TRACKS_SQL + r"""),
p AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id
  FROM plays
), a AS (
  SELECT u.artist, count(*) AS plays FROM p JOIN u ON p.content_id = u.content_id
  WHERE p.content_id <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC NULLS LAST) AS INTEGER) AS rank, artist, plays
FROM a ORDER BY plays DESC, artist ASC NULLS LAST LIMIT 10
"""

LISTENER_PROFILE_HISTORY_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         snapshot_date, age, age_band, tier, listening_hours
  FROM listener_profiles
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, snapshot_date ORDER BY age_band DESC NULLS LAST, age DESC NULLS LAST,
                               tier DESC NULLS LAST, listening_hours DESC NULLS LAST) AS rn
  FROM c WHERE user_id <> ''
), d AS (
  SELECT *, row_number() OVER w = 1 OR lag(age_band) OVER w IS DISTINCT FROM age_band
            OR lag(tier) OVER w IS DISTINCT FROM tier AS changed
  FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY user_id ORDER BY snapshot_date)
), p AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS period FROM d
), g AS (
  SELECT user_id, period, min(snapshot_date) AS valid_from, any_value(age_band) AS age_band, any_value(tier) AS tier,
         count(*) AS snapshots
  FROM p GROUP BY 1, 2
)
SELECT user_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) - 1 AS DATE) AS valid_to,
       age_band, tier, snapshots
FROM g
"""

ENRICHED_PLAYS_SQL = (
    "WITH p AS (" + LOAD_PLAYS_SQL + "), u AS (" + UNIQUE_LISTENERS_SQL + "), t AS (" + UNIQUE_TRACKS_SQL + r"""),
s AS (
  SELECT regexp_replace(replace(coalesce(user_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, snapshot_date,
         max({'band': age_band, 'tier': tier}) AS state
  FROM listener_profiles GROUP BY 1, 2
), d AS (
  SELECT device_id, max(device_type) AS device_type FROM (""" + mart_exports.LOAD_DEVICES_SPOOL_SQL + r""") x GROUP BY 1
), o AS (
  SELECT source_id, max(source_type) AS source_type FROM (""" + mart_exports.LOAD_SOURCES_SPOOL_SQL + r""") x GROUP BY 1
), l AS (
  SELECT location_id, max(country) AS location_country FROM (""" + mart_exports.LOAD_LOCATIONS_SPOOL_SQL + r""") x GROUP BY 1
)
SELECT p.play_date, p.user_id, p.content_id, p.duration_sec, p.revenue_usd, p.logged_at, u.signup_country,
       s.state.band AS age_band, s.state.tier AS tier, t.artist, t.genre, d.device_type, o.source_type, l.location_country
FROM p ASOF LEFT JOIN s ON p.user_id = s.user_id AND p.play_date >= s.snapshot_date
LEFT JOIN u ON p.user_id = u.user_id LEFT JOIN t ON p.content_id = t.content_id
LEFT JOIN d ON p.device_id = d.device_id LEFT JOIN o ON p.source_id = o.source_id
LEFT JOIN l ON p.location_id = l.location_id
""")

WEEKLY_TRACK_CHART_SQL = r"""
WITH c AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         regexp_replace(replace(coalesce(id_date, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM plays
), p AS (
  SELECT content_id, CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS day
  FROM c WHERE content_id <> ''
), n AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, content_id, count(*) AS plays
  FROM p WHERE day IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, content_id) AS position FROM n
), t AS (
  SELECT regexp_replace(replace(coalesce(content_id, ''), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
         max(title) AS title
  FROM tracks GROUP BY 1
)
SELECT a.week_start, CAST(a.position AS INTEGER) AS position, a.content_id, t.title, a.plays,
       CAST((SELECT max(b.position) FROM k b WHERE b.content_id = a.content_id AND b.position <= 50
             AND b.week_start = a.week_start - 7) AS INTEGER) AS previous_position,
       CAST((SELECT min(b.position) FROM k b WHERE b.content_id = a.content_id AND b.position <= 50
             AND b.week_start <= a.week_start) AS INTEGER) AS peak_position,
       (SELECT count(*) FROM k b WHERE b.content_id = a.content_id AND b.position <= 50
        AND b.week_start <= a.week_start) AS weeks_on_chart
FROM k a LEFT JOIN t ON a.content_id = t.content_id WHERE a.position <= 50
"""
