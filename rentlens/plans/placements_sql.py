"""DuckDB statements of what the placement and attempt-log jobs return, used to test them."""

ROOM_CHECK_CTE = r"""
files AS (SELECT *, regexp_extract(path, '[^/]*$') AS leaf FROM room_files WHERE room IS NOT NULL),
room_check AS (
    SELECT campaign_id, room,
        coalesce(list_sort(list(path) FILTER (WHERE path IS NOT NULL AND NOT starts_with(leaf, '.')
                                               AND size_bytes IS NOT NULL)), []) AS images,
        coalesce(list_sort(list(path) FILTER (WHERE path IS NOT NULL AND size_bytes IS NULL)), []) AS missing,
        count(*) FILTER (WHERE starts_with(leaf, '.')) AS hidden
    FROM files GROUP BY campaign_id, room
)
"""

ROOM_IMAGE_CHECK = "WITH " + ROOM_CHECK_CTE + """
SELECT campaign_id, room, images, len(images) AS n_images, missing, hidden FROM room_check"""

PLAN_CTE = ROOM_CHECK_CTE + r""",
rooms AS (SELECT *, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY room) - 1 AS INTEGER) AS room_pos
          FROM room_check),
msgs AS (SELECT campaign_id, message,
                CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY message) - 1 AS INTEGER) AS pos
         FROM ad_messages),
plan AS (
    SELECT r.campaign_id, r.room_pos, r.room, t.target_no, t.group_id,
           'https://social.example.com/groups/' || t.group_id AS group_url, m.message,
           r.images, len(r.images) AS n_images
    FROM rooms r
    LEFT JOIN msgs m ON m.campaign_id = r.campaign_id AND m.pos = r.room_pos
    JOIN target_groups t ON t.campaign_id = r.campaign_id
)
"""

PLAN_PLACEMENTS = "WITH " + PLAN_CTE + " SELECT * FROM plan"

RESUME_PLACEMENTS = "WITH " + PLAN_CTE + r"""
SELECT p.*, count(a.seq) AS attempts, coalesce(bool_or(a.seq IS NOT NULL AND a.success IS NULL), false) AS uncertain
FROM plan p LEFT JOIN post_attempts a ON a.campaign_id = p.campaign_id AND a.room = p.room
     AND regexp_replace(a.group_url, '/$', '') = regexp_replace(p.group_url, '/$', '')
GROUP BY ALL HAVING NOT coalesce(bool_or(a.success), false)"""

CAMPAIGN_SUMMARY = "WITH " + PLAN_CTE + r""",
ids AS (SELECT campaign_id FROM room_files UNION SELECT campaign_id FROM ad_messages
        UNION SELECT campaign_id FROM target_groups UNION SELECT campaign_id FROM post_attempts),
r AS (SELECT campaign_id, count(DISTINCT room) AS rooms,
             count(DISTINCT room) FILTER (WHERE n_images = 0) AS rooms_without_images
      FROM plan GROUP BY ALL),
m AS (SELECT campaign_id, count(*) AS messages FROM ad_messages GROUP BY ALL),
t AS (SELECT campaign_id, count(*) AS targets FROM target_groups GROUP BY ALL),
p AS (SELECT campaign_id, count(*) AS planned FROM plan GROUP BY ALL),
a AS (SELECT campaign_id, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
             count(*) FILTER (WHERE NOT success) AS failures, count(*) FILTER (WHERE success IS NULL) AS unknown
      FROM post_attempts GROUP BY ALL)
SELECT ids.campaign_id, coalesce(rooms, 0) AS rooms, coalesce(rooms_without_images, 0) AS rooms_without_images,
       coalesce(messages, 0) AS messages, greatest(coalesce(messages, 0) - coalesce(rooms, 0), 0) AS spare_messages,
       coalesce(targets, 0) AS targets, coalesce(planned, 0) AS planned, coalesce(attempts, 0) AS attempts,
       coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures, coalesce(unknown, 0) AS unknown
FROM ids LEFT JOIN r USING (campaign_id) LEFT JOIN m USING (campaign_id) LEFT JOIN t USING (campaign_id)
LEFT JOIN p USING (campaign_id) LEFT JOIN a USING (campaign_id)"""

LATEST_OUTCOMES = """
SELECT campaign_id, group_url, success, attempts, attempted_at AS last_attempt_at FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, group_url ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY campaign_id, group_url) AS attempts
    FROM post_attempts) WHERE rn = 1"""

GROUP_POST_SUCCESS = r"""
SELECT group_id, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       count(*) FILTER (WHERE NOT success) AS failures, count(*) FILTER (WHERE success IS NULL) AS unknown,
       count(DISTINCT campaign_id) AS campaigns,
       CASE WHEN count(*) FILTER (WHERE success IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE success) / count(*) FILTER (WHERE success IS NOT NULL) END AS success_rate
FROM (SELECT *, regexp_replace(regexp_replace(group_url, '^https://social\.example\.com/groups/', ''), '/$', '')
          AS group_id FROM post_attempts)
GROUP BY group_id"""

RUN_DURATIONS = """
SELECT run_id, kind, seconds,
       CASE WHEN seconds IS NOT NULL THEN printf('%d:%02d:%02d', CAST(floor(seconds / 3600) AS BIGINT),
            CAST(floor(((seconds % 3600 + 3600) % 3600) / 60) AS BIGINT), ((seconds % 60) + 60) % 60) END AS elapsed
FROM (SELECT run_id, kind, CAST(trunc((epoch_us(ended) - epoch_us(started)) / 1000000) AS BIGINT) AS seconds FROM runs)"""
