"""The page rules stated in SQL over the landed table ``harvest_pages``.

Tests compare the page jobs with these statements; each CTE mirrors one rule:
a page's kept copy, the token chain a harvester follows, and the items of the
pages it reads.
"""

# A page is good when it has no error and its body parses as a JSON object;
# the kept copy is a good one, earliest first, else the earliest, smallest body.
DEDUP_CTE = """
d0 AS (
  SELECT *, (error IS NULL AND body IS NOT NULL
             AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS good
  FROM harvest_pages),
d1 AS (
  SELECT *, COUNT(*) OVER (PARTITION BY harvest_id, resource, request_key, page_no) AS copies,
         ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_key, page_no
                            ORDER BY good DESC, fetched_at, body NULLS FIRST, error NULLS FIRST) AS rn
  FROM d0),
d AS (SELECT harvest_id, resource, request_key, page_no, fetched_at, error, body, copies, good
      FROM d1 WHERE rn = 1)"""

DEDUP_LANDED_PAGES_SQL = f"WITH {DEDUP_CTE} SELECT * FROM d"

HARVEST_REQUEST_COST_SQL = f"""
WITH {DEDUP_CTE}
SELECT harvest_id, resource, CAST(SUM(copies) AS BIGINT) AS landed_rows, COUNT(*) AS pages,
       COUNT(*) FILTER (WHERE NOT good) AS failed_pages,
       CAST(SUM(CASE WHEN good THEN COALESCE(json_array_length(body, '$.items'), 0) ELSE 0 END)
            AS BIGINT) AS items,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY harvest_id, resource"""

# Pages of paged lists read by following tokens from page 0, and how each chain ended.
CHAIN_CTE = DEDUP_CTE + """,
m AS (SELECT harvest_id, resource, request_key, page_no, good,
             CASE WHEN good THEN body->>'$.nextPageToken' END AS tok
      FROM d WHERE resource IN ('playlistItems', 'playlists', 'commentThreads') AND page_no >= 0),
r AS (
  WITH RECURSIVE walk AS (
    SELECT harvest_id, resource, request_key, page_no, tok FROM m WHERE page_no = 0 AND good
    UNION ALL
    SELECT m.harvest_id, m.resource, m.request_key, m.page_no, m.tok
    FROM walk JOIN m ON m.harvest_id = walk.harvest_id AND m.resource = walk.resource
      AND m.request_key = walk.request_key AND m.page_no = walk.page_no + 1
    WHERE walk.tok IS NOT NULL AND m.good)
  SELECT * FROM walk),
last AS (
  SELECT harvest_id, resource, request_key, MAX(page_no) AS last_page FROM r
  GROUP BY harvest_id, resource, request_key),
ends AS (
  SELECT l.harvest_id, l.resource, l.request_key, l.last_page,
         CASE WHEN t.tok IS NULL THEN 'complete'
              WHEN n.page_no IS NOT NULL THEN 'failed' ELSE 'missing' END AS ended_by
  FROM last l
  JOIN r t ON t.harvest_id = l.harvest_id AND t.resource = l.resource
    AND t.request_key = l.request_key AND t.page_no = l.last_page
  LEFT JOIN m n ON n.harvest_id = l.harvest_id AND n.resource = l.resource
    AND n.request_key = l.request_key AND n.page_no = l.last_page + 1),
chain_read AS (
  SELECT r.harvest_id, r.resource, r.request_key, r.page_no,
         r.page_no = e.last_page AS last_in_chain, e.ended_by
  FROM r JOIN ends e ON e.harvest_id = r.harvest_id AND e.resource = r.resource
    AND e.request_key = r.request_key)"""

VALID_PAGE_CHAINS_SQL = f"WITH {CHAIN_CTE} SELECT * FROM chain_read"

PAGE_CHAIN_GAPS_SQL = f"""
WITH {CHAIN_CTE}
SELECT c.harvest_id, c.resource, c.request_key, c.landed_pages,
       COALESCE(x.read_pages, 0) AS read_pages, c.landed_pages - COALESCE(x.read_pages, 0) AS unread_pages,
       c.max_page_no, COALESCE(x.ended_by, 'no_first_page') AS ended_by
FROM (SELECT harvest_id, resource, request_key, COUNT(*) AS landed_pages, MAX(page_no) AS max_page_no
      FROM m GROUP BY harvest_id, resource, request_key) c
LEFT JOIN (SELECT harvest_id, resource, request_key, COUNT(*) AS read_pages, MIN(ended_by) AS ended_by
           FROM chain_read GROUP BY harvest_id, resource, request_key) x
  ON x.harvest_id = c.harvest_id AND x.resource = c.resource AND x.request_key = c.request_key"""

# Items of good pages with their 0-based place.
ITEMS_CTE = CHAIN_CTE + """,
items AS (
  SELECT harvest_id, resource, request_key, page_no, fetched_at,
         CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS item
  FROM (SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS arr FROM d
        WHERE good AND json_type(body, '$.items') = 'ARRAY'))"""

# A counter is decimal digits that fit a bigint; a date is yyyy-MM-dd before any 'T'.
_COUNT = "CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_DATE = ("CASE WHEN regexp_full_match(split_part({x}, 'T', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST(split_part({x}, 'T', 1) AS DATE) END")


def _count(x: str) -> str:
    return _COUNT.format(x=x)


def _date(x: str) -> str:
    return _DATE.format(x=x)


EXTRACT_CHANNELS_SQL = f"""
WITH {ITEMS_CTE},
c AS (
  SELECT harvest_id, request_key, page_no, pos, item->>'$.id' AS channel_id,
         item->>'$.snippet.title' AS channel_name, item->>'$.snippet.description' AS description,
         item->>'$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id,
         item->>'$.statistics.videoCount' AS vc, item->>'$.statistics.viewCount' AS wc,
         item->>'$.statistics.subscriberCount' AS sc
  FROM items WHERE resource = 'channels')
SELECT harvest_id, request_key, page_no, pos, channel_id, channel_name, description,
       uploads_playlist_id, {_count('vc')} AS video_count, {_count('wc')} AS view_count,
       {_count('sc')} AS subscriber_count
FROM c
WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL AND description IS NOT NULL
  AND uploads_playlist_id IS NOT NULL AND {_count('vc')} IS NOT NULL
  AND {_count('wc')} IS NOT NULL AND {_count('sc')} IS NOT NULL"""

EXTRACT_PLAYLISTS_SQL = f"""
WITH {ITEMS_CTE},
p AS (
  SELECT i.harvest_id, i.request_key, i.page_no, i.pos, item->>'$.id' AS playlist_id,
         item->>'$.snippet.title' AS title, item->>'$.snippet.channelId' AS channel_id,
         item->>'$.snippet.channelTitle' AS channel_name, item->>'$.snippet.publishedAt' AS pa,
         item->>'$.contentDetails.itemCount' AS ic
  FROM items i JOIN chain_read c ON c.harvest_id = i.harvest_id AND c.resource = i.resource
    AND c.request_key = i.request_key AND c.page_no = i.page_no
  WHERE i.resource = 'playlists')
SELECT harvest_id, request_key, page_no, pos, playlist_id, title, channel_id, channel_name,
       {_date('pa')} AS published_date, {_count('ic')} AS video_count
FROM p
WHERE playlist_id IS NOT NULL AND title IS NOT NULL AND channel_id IS NOT NULL
  AND channel_name IS NOT NULL AND {_date('pa')} IS NOT NULL AND {_count('ic')} IS NOT NULL"""

# Each harvested channel's uploads list, cut before the first item without a video id.
UPLOADS_CTE = ITEMS_CTE + """,
ch AS (
  SELECT harvest_id, channel_id, uploads FROM (
    SELECT harvest_id, item->>'$.id' AS channel_id,
           item->>'$.contentDetails.relatedPlaylists.uploads' AS uploads,
           ROW_NUMBER() OVER (PARTITION BY harvest_id, item->>'$.id'
                              ORDER BY page_no, pos, request_key) AS rn
    FROM items WHERE resource = 'channels' AND item->>'$.id' IS NOT NULL
      AND item->>'$.contentDetails.relatedPlaylists.uploads' IS NOT NULL)
  WHERE rn = 1),
ui AS (
  SELECT i.harvest_id, i.request_key, i.page_no, i.pos,
         i.item->>'$.snippet.resourceId.videoId' AS video_id,
         ROW_NUMBER() OVER (PARTITION BY i.harvest_id, i.request_key ORDER BY i.page_no, i.pos) - 1
           AS position
  FROM items i JOIN chain_read c ON c.harvest_id = i.harvest_id AND c.resource = i.resource
    AND c.request_key = i.request_key AND c.page_no = i.page_no
  WHERE i.resource = 'playlistItems'),
cut AS (SELECT harvest_id, request_key, MIN(position) AS bad FROM ui WHERE video_id IS NULL
        GROUP BY harvest_id, request_key),
upload_ids AS (
  SELECT ch.harvest_id, ch.channel_id, CAST(ui.position AS INTEGER) AS position, ui.video_id
  FROM ch JOIN ui ON ui.harvest_id = ch.harvest_id AND ui.request_key = ch.uploads
  LEFT JOIN cut ON cut.harvest_id = ui.harvest_id AND cut.request_key = ui.request_key
  WHERE cut.bad IS NULL OR ui.position < cut.bad)"""

EXTRACT_UPLOAD_IDS_SQL = f"WITH {UPLOADS_CTE} SELECT * FROM upload_ids"

BATCH_VIDEO_IDS_SQL = f"""
WITH {UPLOADS_CTE}
SELECT harvest_id, channel_id, CAST(position // 50 AS INTEGER) AS batch_no,
       string_agg(video_id, ',' ORDER BY position) AS ids, CAST(COUNT(*) AS INTEGER) AS n_ids
FROM upload_ids GROUP BY harvest_id, channel_id, position // 50"""

EXTRACT_COMMENTS_SQL = f"""
WITH {UPLOADS_CTE},
cm AS (
  SELECT harvest_id, pos, item->>'$.snippet.topLevelComment.id' AS comment_id,
         request_key AS video_id,
         item->>'$.snippet.topLevelComment.snippet.authorDisplayName' AS author_name,
         item->>'$.snippet.topLevelComment.snippet.textOriginal' AS text,
         item->>'$.snippet.topLevelComment.snippet.publishedAt' AS pa
  FROM items WHERE resource = 'commentThreads' AND page_no = 0 AND pos < 100)
SELECT harvest_id, pos, comment_id, video_id, author_name, text, {_date('pa')} AS published_date
FROM cm
WHERE comment_id IS NOT NULL AND author_name IS NOT NULL AND text IS NOT NULL
  AND {_date('pa')} IS NOT NULL
  AND (harvest_id, video_id) IN (SELECT harvest_id, video_id FROM upload_ids)"""

_VIDEO_COUNTERS = ["viewCount", "likeCount", "favoriteCount", "commentCount"]

EXTRACT_VIDEOS_SQL = f"""
WITH {UPLOADS_CTE},
v AS (
  SELECT harvest_id, page_no, pos, item->>'$.id' AS video_id, request_key AS channel_id,
         item->>'$.snippet.title' AS title, item->>'$.snippet.description' AS description,
         item->>'$.snippet.publishedAt' AS pa,
         item->>'$.snippet.thumbnails.default.url' AS thumbnail_url,
         CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
              THEN array_to_string(CAST(item->'$.snippet.tags' AS VARCHAR[]), ',') ELSE '' END AS tags,
         json_type(item, '$.statistics') AS st,
         {", ".join(f"item->>'$.statistics.{c}' AS r_{c}" for c in _VIDEO_COUNTERS)},
         item->>'$.contentDetails.duration' AS duration,
         COALESCE(item->>'$.contentDetails.caption', '') AS caption
  FROM items WHERE resource = 'videos'),
t AS (
  SELECT *, {_date('pa')} AS published_date,
         {", ".join(f"CASE WHEN r_{c} IS NULL THEN 0 ELSE {_count('r_' + c)} END AS n_{c}"
                    for c in _VIDEO_COUNTERS)}
  FROM v)
SELECT harvest_id, page_no, pos, video_id, channel_id, title, description, published_date,
       thumbnail_url, tags, n_viewCount AS view_count, n_likeCount AS like_count,
       n_favoriteCount AS favorite_count, n_commentCount AS comment_count, duration, caption
FROM t
WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
  AND published_date IS NOT NULL AND thumbnail_url IS NOT NULL
  AND st IS NOT NULL AND st <> 'NULL' AND duration IS NOT NULL
  AND {" AND ".join(f"n_{c} IS NOT NULL" for c in _VIDEO_COUNTERS)}
  AND (harvest_id, channel_id, video_id) IN (SELECT harvest_id, channel_id, video_id FROM upload_ids)"""


# Extracted rows as CTEs on top of the uploads lists, for reports that combine them.
ROWS_CTE = UPLOADS_CTE + f""",
channel_rows AS (WITH {EXTRACT_CHANNELS_SQL.split(ITEMS_CTE + ',', 1)[1]}),
video_rows AS (WITH {EXTRACT_VIDEOS_SQL.split(UPLOADS_CTE + ',', 1)[1]}),
comment_rows AS (WITH {EXTRACT_COMMENTS_SQL.split(UPLOADS_CTE + ',', 1)[1]}),
playlist_rows AS (WITH {EXTRACT_PLAYLISTS_SQL.split(ITEMS_CTE + ',', 1)[1]})"""

CHANNEL_STAT_CHANGES_SQL = f"""
WITH {ROWS_CTE},
per AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id, harvest_id
                                                   ORDER BY request_key, page_no, pos) AS rn
                       FROM channel_rows) WHERE rn = 1),
fl AS (SELECT channel_id, MIN(harvest_id) AS f, MAX(harvest_id) AS l, COUNT(*) AS n
       FROM per GROUP BY channel_id)
SELECT fl.channel_id, fl.f AS first_harvest_id, fl.l AS last_harvest_id,
       b.subscriber_count - a.subscriber_count AS subscriber_change,
       b.view_count - a.view_count AS view_change, b.video_count - a.video_count AS video_change
FROM fl JOIN per a ON a.channel_id = fl.channel_id AND a.harvest_id = fl.f
JOIN per b ON b.channel_id = fl.channel_id AND b.harvest_id = fl.l
WHERE fl.n >= 2"""

VIDEO_VIEW_GROWTH_SQL = f"""
WITH {ROWS_CTE},
per AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id, harvest_id
                                                   ORDER BY channel_id, page_no, pos) AS rn
                       FROM video_rows) WHERE rn = 1),
fl AS (SELECT video_id, MIN(harvest_id) AS f, MAX(harvest_id) AS l, COUNT(*) AS n
       FROM per GROUP BY video_id)
SELECT fl.video_id, fl.f AS first_harvest_id, fl.l AS last_harvest_id,
       a.view_count AS first_views, b.view_count AS last_views,
       b.view_count - a.view_count AS view_growth, b.like_count - a.like_count AS like_growth
FROM fl JOIN per a ON a.video_id = fl.video_id AND a.harvest_id = fl.f
JOIN per b ON b.video_id = fl.video_id AND b.harvest_id = fl.l
WHERE fl.n >= 2"""

UNFETCHED_VIDEOS_SQL = f"""
WITH {ROWS_CTE}
SELECT u.harvest_id, u.channel_id, u.video_id, MIN(u.position) AS first_position,
       CAST(MIN(u.position) // 50 AS INTEGER) AS batch_no
FROM upload_ids u
WHERE (u.harvest_id, u.channel_id, u.video_id) NOT IN
      (SELECT harvest_id, channel_id, video_id FROM video_rows)
GROUP BY u.harvest_id, u.channel_id, u.video_id"""

HARVEST_COVERAGE_SQL = f"""
WITH {ROWS_CTE},
asked AS (SELECT DISTINCT harvest_id, unnest(string_split(request_key, ',')) AS channel_id
          FROM harvest_pages WHERE resource = 'channels'),
back AS (SELECT DISTINCT harvest_id, item->>'$.id' AS channel_id FROM items
         WHERE resource = 'channels' AND item->>'$.id' IS NOT NULL)
SELECT a.harvest_id, a.channel_id,
       (a.harvest_id, a.channel_id) IN (SELECT harvest_id, channel_id FROM back) AS returned,
       (a.harvest_id, a.channel_id) IN (SELECT harvest_id, channel_id FROM channel_rows) AS accepted
FROM asked a"""


def _keys_cte() -> str:
    return """
ent AS (
  SELECT harvest_id, 'channels' AS entity, request_key, page_no, pos, channel_id AS key_value,
         CAST(NULL AS VARCHAR) AS parent_key FROM channel_rows
  UNION ALL
  SELECT harvest_id, 'playlists', request_key, page_no, pos, playlist_id, channel_id FROM playlist_rows
  UNION ALL
  SELECT harvest_id, 'videos', channel_id, page_no, pos, video_id, channel_id FROM video_rows
  UNION ALL
  SELECT harvest_id, 'comments', video_id, 0, pos, comment_id, video_id FROM comment_rows)"""


CHECK_PRIMARY_KEYS_SQL = f"""
WITH {ROWS_CTE}, {_keys_cte()},
stored AS (
  SELECT 'channels' AS entity, channel_id AS key_value FROM channels
  UNION SELECT 'playlists', playlist_id FROM playlists
  UNION SELECT 'videos', video_id FROM videos
  UNION SELECT 'comments', comment_id FROM video_comments),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, entity, key_value
                                        ORDER BY request_key, page_no, pos) AS rn FROM ent)
SELECT harvest_id, entity, request_key, page_no, pos, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN (entity, key_value) IN (SELECT entity, key_value FROM stored) THEN 'already_stored'
            ELSE 'repeated_key' END AS problem
FROM ranked
WHERE key_value IS NULL OR (entity, key_value) IN (SELECT entity, key_value FROM stored) OR rn > 1"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH {ROWS_CTE}, {_keys_cte()}
SELECT c.harvest_id, c.entity, c.request_key, c.page_no, c.pos, c.key_value, c.parent_key
FROM ent c
WHERE c.entity <> 'channels' AND c.parent_key IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM ent p WHERE p.harvest_id = c.harvest_id AND p.key_value = c.parent_key
      AND p.entity = CASE WHEN c.entity = 'comments' THEN 'videos' ELSE 'channels' END)
  AND NOT (c.entity <> 'comments' AND c.parent_key IN (SELECT channel_id FROM channels
                                                       WHERE channel_id IS NOT NULL))
  AND NOT (c.entity = 'comments' AND c.parent_key IN (SELECT video_id FROM videos
                                                      WHERE video_id IS NOT NULL))"""


_MISSING = "CASE WHEN {missing} THEN 'missing_field' WHEN {bad} THEN 'bad_value' END"


def _reason(required: list[str], parsed: list[tuple[str, str]]) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    bad = " OR ".join(f"({raw} IS NOT NULL AND {val} IS NULL)" for raw, val in parsed)
    return _MISSING.format(missing=missing, bad=bad)


_CH_COUNTS = [f"item->>'$.statistics.{c}'" for c in ("videoCount", "viewCount", "subscriberCount")]
_V_COUNTS = [f"item->>'$.statistics.{c}'" for c in _VIDEO_COUNTERS]
_TOP = "item->>'$.snippet.topLevelComment"

REJECTS_CTE = ROWS_CTE + f""",
lists AS (SELECT DISTINCT harvest_id, uploads AS request_key FROM ch),
rejects AS (
  SELECT harvest_id, resource, request_key, page_no, CAST(NULL AS INTEGER) AS pos,
         CAST(NULL AS VARCHAR) AS item_id, 'request_failed' AS reason
  FROM d WHERE NOT good AND (resource IN ('channels', 'videos')
                             OR (resource = 'commentThreads' AND page_no = 0))
  UNION ALL
  SELECT m.harvest_id, m.resource, m.request_key, m.page_no, NULL, NULL, 'request_failed'
  FROM m LEFT JOIN ends e ON e.harvest_id = m.harvest_id AND e.resource = m.resource
    AND e.request_key = m.request_key
  WHERE m.resource IN ('playlists', 'playlistItems') AND NOT m.good
    AND ((e.ended_by = 'failed' AND m.page_no = e.last_page + 1) OR m.page_no = 0)
    AND (m.resource = 'playlists'
         OR (m.harvest_id, m.request_key) IN (SELECT harvest_id, request_key FROM lists))
  UNION ALL
  SELECT * FROM (
    SELECT harvest_id, resource, request_key, page_no, pos, item->>'$.id',
           {_reason(["item->>'$.id'", "item->>'$.snippet.title'", "item->>'$.snippet.description'",
                     "item->>'$.contentDetails.relatedPlaylists.uploads'", *_CH_COUNTS],
                    [(c, _count(c)) for c in _CH_COUNTS])} AS reason
    FROM items WHERE resource = 'channels') WHERE reason IS NOT NULL
  UNION ALL
  SELECT ui.harvest_id, 'playlistItems', ui.request_key, ui.page_no, ui.pos, NULL, 'missing_field'
  FROM ui JOIN cut ON cut.harvest_id = ui.harvest_id AND cut.request_key = ui.request_key
    AND ui.position = cut.bad
  WHERE (ui.harvest_id, ui.request_key) IN (SELECT harvest_id, request_key FROM lists)
  UNION ALL
  SELECT * FROM (
    SELECT harvest_id, resource, request_key, page_no, pos, item->>'$.id',
           {_reason(["item->>'$.id'", "item->>'$.snippet.title'", "item->>'$.snippet.description'",
                     "item->>'$.snippet.publishedAt'", "item->>'$.snippet.thumbnails.default.url'",
                     "CASE WHEN json_type(item, '$.statistics') <> 'NULL' THEN 1 END",
                     "item->>'$.contentDetails.duration'"],
                    [("item->>'$.snippet.publishedAt'", _date("item->>'$.snippet.publishedAt'"))]
                    + [(c, _count(c)) for c in _V_COUNTS])} AS reason
    FROM items WHERE resource = 'videos') WHERE reason IS NOT NULL
  UNION ALL
  SELECT * FROM (
    SELECT harvest_id, resource, request_key, page_no, pos, item->>'$.id',
           {_reason([f"{_TOP}.id'", f"{_TOP}.snippet.authorDisplayName'",
                     f"{_TOP}.snippet.textOriginal'", f"{_TOP}.snippet.publishedAt'"],
                    [(f"{_TOP}.snippet.publishedAt'",
                      _date(f"{_TOP}.snippet.publishedAt'"))])} AS reason
    FROM items WHERE resource = 'commentThreads' AND page_no = 0 AND pos < 100)
  WHERE reason IS NOT NULL
  UNION ALL
  SELECT * FROM (
    SELECT i.harvest_id, i.resource, i.request_key, i.page_no, i.pos, item->>'$.id',
           {_reason(["item->>'$.id'", "item->>'$.snippet.title'", "item->>'$.snippet.channelId'",
                     "item->>'$.snippet.channelTitle'", "item->>'$.snippet.publishedAt'",
                     "item->>'$.contentDetails.itemCount'"],
                    [("item->>'$.snippet.publishedAt'", _date("item->>'$.snippet.publishedAt'")),
                     ("item->>'$.contentDetails.itemCount'",
                      _count("item->>'$.contentDetails.itemCount'"))])} AS reason
    FROM items i JOIN chain_read c ON c.harvest_id = i.harvest_id AND c.resource = i.resource
      AND c.request_key = i.request_key AND c.page_no = i.page_no
    WHERE i.resource = 'playlists') WHERE reason IS NOT NULL)"""

EXTRACT_REJECTS_SQL = f"WITH {REJECTS_CTE} SELECT * FROM rejects"

REJECT_REASON_SUMMARY_SQL = f"""
WITH {REJECTS_CTE}
SELECT harvest_id, resource, reason, COUNT(*) AS n_rejects,
       COUNT(DISTINCT request_key) AS n_request_keys
FROM rejects GROUP BY harvest_id, resource, reason"""


def _classify(rows: str, key: str, order: str, stored: str, parent: str | None,
              avail: str | None) -> str:
    """Quarantine outcomes of ``rows`` as one SELECT: the same key rules, all harvests at once."""
    parent_ok = "TRUE" if parent is None else (
        f"(r.{parent} IS NULL OR r.{parent} IN (SELECT k FROM {avail} WHERE h <= r.harvest_id))")
    return f"""(
  WITH r0 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, {key} ORDER BY {order}) AS rn
              FROM {rows}),
  r AS (SELECT r.*, {key} IN (SELECT {key} FROM {stored} WHERE {key} IS NOT NULL) AS st,
               {parent_ok} AS pok FROM r0 AS r),
  loads AS (SELECT {key}, MIN(harvest_id) AS lh FROM r
            WHERE {key} IS NOT NULL AND NOT st AND rn = 1 AND pok GROUP BY {key})
  SELECT r.*, CASE WHEN r.{key} IS NULL THEN 'null_key'
                   WHEN r.st THEN 'already_stored'
                   WHEN loads.lh < r.harvest_id THEN 'already_stored'
                   WHEN r.rn > 1 THEN 'repeated_key'
                   WHEN NOT r.pok THEN 'orphan' ELSE 'loaded' END AS outcome
  FROM r LEFT JOIN loads ON loads.{key} = r.{key})"""


LOADS_CTE = REJECTS_CTE + f""",
o_channels AS {_classify("channel_rows", "channel_id", "request_key, page_no, pos", "channels",
                         None, None)},
avail_channels AS (SELECT channel_id AS k, -9223372036854775808 AS h FROM channels
                   UNION ALL SELECT channel_id, harvest_id FROM o_channels WHERE outcome = 'loaded'),
o_playlists AS {_classify("playlist_rows", "playlist_id", "request_key, page_no, pos", "playlists",
                          "channel_id", "avail_channels")},
o_videos AS {_classify("video_rows", "video_id", "channel_id, page_no, pos", "videos",
                       "channel_id", "avail_channels")},
avail_videos AS (SELECT video_id AS k, -9223372036854775808 AS h FROM videos
                 UNION ALL SELECT video_id, harvest_id FROM o_videos WHERE outcome = 'loaded'),
o_comments AS {_classify("comment_rows", "comment_id", "video_id, pos", "video_comments",
                         "video_id", "avail_videos")}"""

LOAD_CHANNELS_SQL = (f"WITH {LOADS_CTE} SELECT harvest_id, request_key, page_no, pos, channel_id, "
                     "outcome FROM o_channels")
LOAD_PLAYLISTS_SQL = (f"WITH {LOADS_CTE} SELECT harvest_id, request_key, page_no, pos, playlist_id, "
                      "channel_id, outcome FROM o_playlists")
LOAD_VIDEOS_SQL = (f"WITH {LOADS_CTE} SELECT harvest_id, channel_id, page_no, pos, video_id, "
                   "outcome FROM o_videos")
LOAD_COMMENTS_SQL = (f"WITH {LOADS_CTE} SELECT harvest_id, video_id, pos, comment_id, outcome "
                     "FROM o_comments")

HARVEST_INGEST_SQL = f"""
WITH {LOADS_CTE},
per AS (
  SELECT harvest_id, 'channels' AS table_name, outcome FROM o_channels
  UNION ALL SELECT harvest_id, 'playlists', outcome FROM o_playlists
  UNION ALL SELECT harvest_id, 'videos', outcome FROM o_videos
  UNION ALL SELECT harvest_id, 'video_comments', outcome FROM o_comments),
rj AS (SELECT harvest_id, CASE resource WHEN 'channels' THEN 'channels'
                                        WHEN 'playlists' THEN 'playlists'
                                        WHEN 'commentThreads' THEN 'video_comments'
                                        ELSE 'videos' END AS table_name, COUNT(*) AS n
       FROM rejects GROUP BY 1, 2),
grid AS (SELECT h.harvest_id, t.table_name FROM (SELECT DISTINCT harvest_id FROM harvest_pages) h,
         (VALUES ('channels'), ('playlists'), ('videos'), ('video_comments')) t(table_name))
SELECT g.harvest_id, g.table_name, COUNT(p.outcome) AS extracted_rows,
       COUNT(p.outcome) FILTER (WHERE p.outcome = 'loaded') AS loaded_rows,
       COUNT(p.outcome) FILTER (WHERE p.outcome <> 'loaded') AS refused_rows,
       CAST(COALESCE(MAX(rj.n), 0) AS BIGINT) AS rejected_items
FROM grid g LEFT JOIN per p ON p.harvest_id = g.harvest_id AND p.table_name = g.table_name
LEFT JOIN rj ON rj.harvest_id = g.harvest_id AND rj.table_name = g.table_name
GROUP BY g.harvest_id, g.table_name"""


CHANNEL_PREVIEW_SQL = f"""
WITH {ROWS_CTE},
req AS (SELECT id_text FROM channel_requests
        WHERE request_id = (SELECT MIN(request_id) FROM channel_requests)
          AND id_text IS NOT NULL AND id_text <> ''),
ids AS (SELECT DISTINCT regexp_replace(regexp_replace(p, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+', ''),
                                       '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+$', '') AS channel_id
        FROM (SELECT unnest(string_split(id_text, ',')) AS p FROM req)),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id
                                      ORDER BY harvest_id DESC, request_key, page_no, pos) AS rn
         FROM channel_rows WHERE channel_id IN (SELECT channel_id FROM ids WHERE channel_id <> ''))
SELECT channel_id, channel_name, description, uploads_playlist_id, video_count, view_count,
       subscriber_count, harvest_id
FROM best WHERE rn = 1"""


WAREHOUSE_SETUP_SQL = """
SELECT 'channels' AS table_name, COUNT(*) AS row_count FROM channels
UNION ALL SELECT 'playlists', COUNT(*) FROM playlists
UNION ALL SELECT 'videos', COUNT(*) FROM videos
UNION ALL SELECT 'video_comments', COUNT(*) FROM video_comments"""

_VIDEO_OUT = ("video_id, channel_id, title, description, published_date, thumbnail_url, tags, "
              "view_count, like_count, favorite_count, comment_count, duration, caption")

VIDEO_STATS_UPSERT_SQL = f"""
WITH {ROWS_CTE},
newest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id
                          ORDER BY harvest_id DESC, channel_id, page_no, pos) AS rn
                          FROM video_rows WHERE video_id IS NOT NULL) WHERE rn = 1)
SELECT {_VIDEO_OUT} FROM newest
UNION ALL
SELECT {_VIDEO_OUT} FROM videos
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM newest)"""

# Final results of the streams over the whole table equal these batch statements.
STREAM_DEDUP_PAGES_SQL = DEDUP_LANDED_PAGES_SQL
STREAM_HARVEST_INGEST_SQL = HARVEST_INGEST_SQL

STREAM_FAILED_REQUESTS_WINDOWED_SQL = f"""
WITH {DEDUP_CTE}
SELECT CAST(date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       resource, COUNT(*) AS landed_rows, COUNT(*) FILTER (WHERE NOT good) AS failed_rows
FROM d0 GROUP BY 1, 2"""

STREAM_COMMENT_COUNTS_HOURLY_SQL = f"""
WITH {ITEMS_CTE},
c AS (SELECT request_key AS video_id, item->>'$.snippet.topLevelComment.id' AS comment_id,
             item->>'$.snippet.topLevelComment.snippet.publishedAt' AS pa
      FROM items WHERE resource = 'commentThreads')
SELECT video_id,
       date_trunc('hour', TRY_CAST(replace(pa, 'Z', '') AS TIMESTAMP)) AS hour_start,
       COUNT(DISTINCT comment_id) AS n_comments
FROM c
WHERE comment_id IS NOT NULL
  AND regexp_full_match(pa, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z')
  AND TRY_CAST(replace(pa, 'Z', '') AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2"""

STREAM_LATEST_VIDEO_STATS_SQL = f"""
WITH {ROWS_CTE},
landed AS (SELECT v.*, i.fetched_at FROM video_rows v JOIN items i
           ON i.harvest_id = v.harvest_id AND i.resource = 'videos' AND i.request_key = v.channel_id
          AND i.page_no = v.page_no AND i.pos = v.pos),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id ORDER BY harvest_id DESC,
                                      fetched_at DESC, channel_id, page_no, pos) AS rn FROM landed)
SELECT video_id, channel_id, harvest_id, fetched_at, view_count, like_count, comment_count
FROM best WHERE rn = 1"""


# Communities of channels sharing a comment author, by reachability.
COMMENTER_CHANNEL_COMPONENTS_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT m.author_name, v.channel_id FROM video_comments m
          JOIN videos v ON m.video_id = v.video_id
          WHERE m.author_name IS NOT NULL AND v.channel_id IS NOT NULL),
nodes AS (SELECT DISTINCT v.channel_id FROM video_comments m JOIN videos v ON m.video_id = v.video_id
          WHERE v.channel_id IS NOT NULL),
reach(channel_id, label) AS (
  SELECT channel_id, channel_id FROM nodes
  UNION
  SELECT e2.channel_id, reach.label FROM reach
  JOIN edges e1 ON e1.channel_id = reach.channel_id
  JOIN edges e2 ON e2.author_name = e1.author_name),
comp AS (SELECT channel_id, MIN(label) AS component FROM reach GROUP BY channel_id)
SELECT channel_id, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp"""


def _loads_chain(p: str) -> str:
    """The quarantine load over row CTEs named ``<p>channel_rows`` and so on."""
    return f"""
{p}o_channels AS {_classify(p + "channel_rows", "channel_id", "request_key, page_no, pos",
                            "channels", None, None)},
{p}avail_channels AS (SELECT channel_id AS k, -9223372036854775808 AS h FROM channels
                      UNION ALL SELECT channel_id, harvest_id FROM {p}o_channels
                      WHERE outcome = 'loaded'),
{p}o_playlists AS {_classify(p + "playlist_rows", "playlist_id", "request_key, page_no, pos",
                             "playlists", "channel_id", p + "avail_channels")},
{p}o_videos AS {_classify(p + "video_rows", "video_id", "channel_id, page_no, pos", "videos",
                          "channel_id", p + "avail_channels")},
{p}avail_videos AS (SELECT video_id AS k, -9223372036854775808 AS h FROM videos
                    UNION ALL SELECT video_id, harvest_id FROM {p}o_videos WHERE outcome = 'loaded'),
{p}o_comments AS {_classify(p + "comment_rows", "comment_id", "video_id, pos", "video_comments",
                            "video_id", p + "avail_videos")}"""


def _counts(p: str) -> str:
    return f"""
{p}per AS (
  SELECT harvest_id, 'channels' AS table_name, outcome FROM {p}o_channels
  UNION ALL SELECT harvest_id, 'playlists', outcome FROM {p}o_playlists
  UNION ALL SELECT harvest_id, 'videos', outcome FROM {p}o_videos
  UNION ALL SELECT harvest_id, 'video_comments', outcome FROM {p}o_comments),
{p}rj AS (SELECT harvest_id, CASE resource WHEN 'channels' THEN 'channels'
                                          WHEN 'playlists' THEN 'playlists'
                                          WHEN 'commentThreads' THEN 'video_comments'
                                          ELSE 'videos' END AS table_name, COUNT(*) AS n
          FROM {p}rejects GROUP BY 1, 2),
{p}grid AS (SELECT h.harvest_id, t.table_name FROM (SELECT DISTINCT harvest_id FROM harvest_pages) h,
            (VALUES ('channels'), ('playlists'), ('videos'), ('video_comments')) t(table_name))
SELECT g.harvest_id, g.table_name, COUNT(p.outcome) AS extracted_rows,
       COUNT(p.outcome) FILTER (WHERE p.outcome = 'loaded') AS loaded_rows,
       COUNT(p.outcome) FILTER (WHERE p.outcome <> 'loaded') AS refused_rows,
       CAST(COALESCE(MAX(rj.n), 0) AS BIGINT) AS rejected_items
FROM {p}grid g LEFT JOIN {p}per p ON p.harvest_id = g.harvest_id AND p.table_name = g.table_name
LEFT JOIN {p}rj rj ON rj.harvest_id = g.harvest_id AND rj.table_name = g.table_name
GROUP BY g.harvest_id, g.table_name"""


_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]"

MIGRATE_REQUESTED_CHANNELS_SQL = f"""
WITH {REJECTS_CTE},
req_ids AS (
  SELECT DISTINCT regexp_replace(regexp_replace(p, '^{_SPACE}+', ''), '{_SPACE}+$', '') AS channel_id
  FROM (SELECT unnest(string_split(id_text, ',')) AS p FROM channel_requests
        WHERE request_id = (SELECT MIN(request_id) FROM channel_requests)
          AND id_text IS NOT NULL AND id_text <> '')),
ids AS (SELECT channel_id FROM req_ids WHERE channel_id <> ''),
req_lists AS (SELECT DISTINCT ch.harvest_id, ch.uploads AS request_key FROM ch
              WHERE ch.channel_id IN (SELECT channel_id FROM ids)),
req_listed AS (SELECT DISTINCT harvest_id, video_id FROM upload_ids
               WHERE channel_id IN (SELECT channel_id FROM ids)),
m_channel_rows AS (SELECT * FROM channel_rows WHERE channel_id IN (SELECT channel_id FROM ids)),
m_playlist_rows AS (SELECT * FROM playlist_rows WHERE request_key IN (SELECT channel_id FROM ids)),
m_video_rows AS (SELECT * FROM video_rows WHERE channel_id IN (SELECT channel_id FROM ids)),
m_comment_rows AS (SELECT * FROM comment_rows
                   WHERE (harvest_id, video_id) IN (SELECT harvest_id, video_id FROM req_listed)),
m_rejects AS (
  SELECT * FROM rejects WHERE resource = 'channels' AND item_id IN (SELECT channel_id FROM ids)
  UNION ALL
  SELECT DISTINCT r.* FROM rejects r, unnest(string_split(r.request_key, ',')) AS piece(p)
  WHERE r.resource = 'channels' AND r.item_id IS NULL AND piece.p IN (SELECT channel_id FROM ids)
  UNION ALL
  SELECT * FROM rejects WHERE resource IN ('playlists', 'videos')
    AND request_key IN (SELECT channel_id FROM ids)
  UNION ALL
  SELECT * FROM rejects WHERE resource = 'playlistItems'
    AND (harvest_id, request_key) IN (SELECT harvest_id, request_key FROM req_lists)
  UNION ALL
  SELECT * FROM rejects WHERE resource = 'commentThreads'
    AND (harvest_id, request_key) IN (SELECT harvest_id, video_id FROM req_listed)),
{_loads_chain("m_")},
{_counts("m_")}"""

CATALOGUE_HISTORY_SQL = f"""
WITH e AS (
  SELECT 'channel' AS entity, channel_id AS entity_id, harvest_id, request_key AS rk, page_no, pos, channel_name AS title, description
  FROM ({EXTRACT_CHANNELS_SQL})
  UNION ALL
  SELECT 'video', video_id, harvest_id, channel_id, page_no, pos, title, description FROM ({EXTRACT_VIDEOS_SQL})),
f AS (SELECT * FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, entity_id, harvest_id ORDER BY rk, page_no, pos) = 1),
g AS (SELECT *, CASE WHEN LAG(harvest_id) OVER w IS NOT NULL AND LAG(title) OVER w IS NOT DISTINCT FROM title
                      AND LAG(description) OVER w IS NOT DISTINCT FROM description THEN 0 ELSE 1 END AS begins
      FROM f WINDOW w AS (PARTITION BY entity, entity_id ORDER BY harvest_id)),
v AS (SELECT *, SUM(begins) OVER (PARTITION BY entity, entity_id ORDER BY harvest_id) AS version FROM g)
SELECT entity, entity_id, CAST(version AS INTEGER) AS version, MIN(title) AS title, MIN(description) AS description,
       MIN(harvest_id) AS first_harvest_id, MAX(harvest_id) AS last_harvest_id,
       version = MAX(version) OVER (PARTITION BY entity, entity_id) AS is_current
FROM v GROUP BY entity, entity_id, version"""

PLAN_NEXT_HARVEST_SQL = f"""
WITH {ITEMS_CTE},
ch AS (SELECT DISTINCT harvest_id, item->>'$.id' AS id, item->>'$.contentDetails.relatedPlaylists.uploads' AS uploads
       FROM items WHERE resource = 'channels'),
lists AS (SELECT harvest_id, 'playlists' AS resource, id AS request_key FROM ch
          UNION SELECT harvest_id, 'playlistItems', uploads FROM ch),
up AS (SELECT DISTINCT harvest_id, video_id FROM ({EXTRACT_UPLOAD_IDS_SQL})),
vid AS (SELECT DISTINCT harvest_id, video_id FROM ({EXTRACT_VIDEOS_SQL})),
need AS (
  SELECT harvest_id, 'channels' AS resource, unnest(string_split(request_key, ',')) AS request_key, good AS done FROM d WHERE resource = 'channels'
  UNION ALL
  SELECT l.*, EXISTS (SELECT 1 FROM chain_read c WHERE c.harvest_id = l.harvest_id AND c.resource = l.resource
                      AND c.request_key = l.request_key AND c.ended_by = 'complete') FROM lists l
  UNION ALL
  SELECT harvest_id, 'videos', video_id, EXISTS (SELECT 1 FROM vid WHERE vid.harvest_id = up.harvest_id AND vid.video_id = up.video_id) FROM up
  UNION ALL
  SELECT harvest_id, 'commentThreads', video_id, EXISTS (
    SELECT 1 FROM d WHERE d.resource = 'commentThreads' AND d.page_no = 0 AND d.harvest_id = up.harvest_id
      AND d.request_key = up.video_id AND (d.good OR d.error = 'commentsDisabled')) FROM up)
SELECT resource, request_key, MAX(harvest_id) AS last_harvest_id FROM need n
WHERE request_key <> '' AND harvest_id = (SELECT MAX(harvest_id) FROM need m WHERE m.resource = n.resource AND m.request_key = n.request_key)
GROUP BY resource, request_key HAVING NOT bool_or(done)"""
