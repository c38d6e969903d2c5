"""DuckDB statements of what the post-flow jobs return, used to test them.

Each statement runs over views named as the stored tables.  They state the
rules in the collector's own step order (stale cut first, then links, then
the cap), independently of how the Spark jobs arrange the work.  RE2 has no
digit-value function, so only Thai and ASCII digits are mapped here.
"""

LEXICON_CTE = r"""
lex AS (
    SELECT kind, lower(term) AS term FROM (
        SELECT 'agent_name' AS kind, agent_name AS term FROM lexicon_sheet
        UNION ALL SELECT 'name_fragment', prefix_name FROM lexicon_sheet
        UNION ALL SELECT 'owner_phrase', owner_pharses FROM lexicon_sheet
        UNION ALL SELECT 'agent_phrase', agent_pharses FROM lexicon_sheet
        UNION ALL SELECT 'profile_phrase', portal_profiles FROM lexicon_sheet
    ) WHERE term IS NOT NULL AND NOT regexp_full_match(term, '[\t-\r\x{85}\p{Z}]*')
    UNION ALL SELECT * FROM (VALUES ('welcome', 'welcome agent'), ('welcome', 'agent welcome'),
        ('welcome', 'welcome co agent'), ('welcome', 'welcome, agent'), ('welcome_short', 'co agent welcome')) w(kind, term)
)
"""

# Observations with dates, agent flags and staleness, then the collector's steps.
COLLECTED_CTES = r"""
obs AS (SELECT DISTINCT * FROM observations),
labelled AS (
    SELECT *,
        translate(date_label, '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS lbl,
        CAST(observed_at AS DATE) AS today
    FROM obs
),
parsed AS (
    SELECT *,
        regexp_extract(lbl, '(\p{Nd}+)[\t-\r\x{85}\p{Z}]+([^\t-\r\x{85}\p{Z}]+)[\t-\r\x{85}\p{Z}]+(\p{Nd}{4})', ['d', 'm', 'y']) AS f,
        regexp_extract(lbl, '(\p{Nd}+)[\t-\r\x{85}\p{Z}]+([^\t-\r\x{85}\p{Z}]+)', ['d', 'm']) AS y,
        regexp_extract(lbl, '(\p{Nd}+)[\t-\r\x{85}\p{Z}]*วัน', 1) AS n
    FROM labelled
),
months AS (
    SELECT * FROM (VALUES ('มกราคม', 1), ('กุมภาพันธ์', 2), ('มีนาคม', 3), ('เมษายน', 4),
        ('พฤษภาคม', 5), ('มิถุนายน', 6), ('กรกฎาคม', 7), ('สิงหาคม', 8), ('กันยายน', 9),
        ('ตุลาคม', 10), ('พฤศจิกายน', 11), ('ธันวาคม', 12)) t(name, num)
),
dated AS (
    SELECT *, CASE WHEN post_date IS NULL THEN 'invalid' ELSE rule END AS date_rule FROM (
    SELECT p.*,
        CASE
            WHEN date_label IS NULL OR date_label = '' THEN today
            WHEN f.d <> '' THEN CASE WHEN mf.num IS NULL THEN today
                ELSE try_strptime(f.y || '-' || mf.num || '-' || f.d, '%Y-%m-%d')::DATE END
            WHEN y.d <> '' THEN CASE WHEN my.num IS NULL THEN today
                ELSE try_strptime(year(today) || '-' || my.num || '-' || y.d, '%Y-%m-%d')::DATE END
            WHEN n <> '' THEN today - CAST(n AS INTEGER)
            ELSE today
        END AS post_date,
        CASE
            WHEN date_label IS NULL OR date_label = '' THEN 'empty'
            WHEN f.d <> '' THEN 'full'
            WHEN y.d <> '' THEN 'yearless'
            WHEN n <> '' THEN 'days'
            ELSE 'fallback'
        END AS rule
    FROM parsed p
    LEFT JOIN months mf ON mf.name = p.f.m
    LEFT JOIN months my ON my.name = p.y.m)
),
is_agent AS (
    SELECT d.*,
        EXISTS (SELECT 1 FROM lex WHERE kind = 'agent_name' AND (term = lower(d.author) OR term = lower(d.shared_author)))
        OR EXISTS (SELECT 1 FROM lex WHERE kind = 'name_fragment' AND replace(term, ' ', '') <> '' AND (
            contains(replace(lower(d.author), ' ', ''), replace(term, ' ', ''))
            OR contains(replace(lower(d.shared_author), ' ', ''), replace(term, ' ', '')))) AS agent
    FROM dated d
),
remaining AS (
    SELECT *, coalesce(CAST(post_date AS TIMESTAMP) < observed_at - INTERVAL 5 DAY, false) AS is_stale
    FROM is_agent WHERE NOT coalesce(agent, false)
),
stale_no AS (
    SELECT *, sum(CASE WHEN is_stale THEN 1 ELSE 0 END) OVER (
        PARTITION BY run_id, group_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_stale
    FROM remaining
),
before_cut AS (SELECT * FROM stale_no WHERE n_stale < 5),
linked AS (SELECT * FROM before_cut WHERE post_link IS NOT NULL AND post_link <> ''),
first_link AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, group_id, post_link ORDER BY seq) AS rn FROM linked)
    WHERE rn = 1
),
capped AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, group_id ORDER BY seq) AS rn2 FROM first_link)
    WHERE rn2 <= 100
)
"""

COLLECTED_COLUMNS = """run_id, group_id, seq, post_date, strftime(post_date, '%d/%m/%Y') AS date, author,
       shared_author, content, post_link, post_id, is_stale"""

COLLECT_GROUP_POSTS = "WITH " + LEXICON_CTE + "," + COLLECTED_CTES + "\nSELECT " + COLLECTED_COLUMNS + " FROM capped"

# Segment and owner / agent status of a row's content, over a relation named `src`.
LABELLED_CTE = r"""
seg AS (SELECT *, CASE WHEN length(content) > 150 THEN 'renter' ELSE 'seeker' END AS segment FROM src),
labelled_posts AS (
    SELECT *, CASE WHEN segment = 'renter' THEN CASE
        WHEN EXISTS (SELECT 1 FROM lex WHERE kind = 'welcome' AND contains(lower(replace(content, '-', ' ')), term)) THEN 'agent'
        WHEN EXISTS (SELECT 1 FROM lex WHERE kind = 'owner_phrase' AND contains(lower(replace(content, '-', ' ')), term)) THEN 'owner'
        WHEN EXISTS (SELECT 1 FROM lex WHERE kind = 'agent_phrase' AND contains(lower(replace(content, '-', ' ')), term)) THEN 'agent'
        ELSE 'not sure' END END AS status
    FROM seg
)
"""

_WITH_ALL = "WITH " + LEXICON_CTE + "," + COLLECTED_CTES

LOAD_LEXICON = "WITH " + LEXICON_CTE + " SELECT kind, term FROM lex"

LEXICON_SIZES = ("WITH " + LEXICON_CTE +
                 " SELECT kind, count(*) AS n_terms, count(DISTINCT term) AS n_distinct FROM lex GROUP BY kind")

RESOLVE_POST_DATES = _WITH_ALL + """
SELECT DISTINCT run_id, group_id, seq, date_label, post_date, date_rule FROM dated"""

VALIDATE_OBSERVATIONS = _WITH_ALL + """,
keyed AS (SELECT * FROM observations WHERE run_id IS NOT NULL AND group_id IS NOT NULL AND seq IS NOT NULL),
copies AS (SELECT run_id, group_id, seq, count(*) AS copies FROM keyed GROUP BY ALL),
variants AS (SELECT run_id, group_id, seq, count(*) AS n_variants FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL),
invalid AS (SELECT DISTINCT run_id, group_id, seq FROM dated WHERE date_rule = 'invalid'),
judged AS (
    SELECT c.run_id, c.group_id, c.seq, c.copies,
        CASE WHEN v.n_variants > 1 THEN 'conflict' WHEN c.copies > 1 THEN 'repeated'
             WHEN i.seq IS NOT NULL THEN 'invalid_date' END AS reason
    FROM copies c JOIN variants v USING (run_id, group_id, seq)
    LEFT JOIN invalid i USING (run_id, group_id, seq)
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT run_id, group_id, seq, 1 AS copies, 'missing_key' AS reason FROM observations
WHERE run_id IS NULL OR group_id IS NULL OR seq IS NULL"""

TRIAGE_POSTS = _WITH_ALL + ", src AS (SELECT * FROM capped)," + LABELLED_CTE + """
SELECT run_id, group_id, seq, author, content, post_link, segment, status FROM labelled_posts"""

CLASSIFY_OBSERVATIONS = ("WITH " + LEXICON_CTE + ", src AS (SELECT DISTINCT run_id, group_id, seq, author, post_link, "
                         "content FROM observations)," + LABELLED_CTE + """
SELECT run_id, group_id, seq, author, post_link, segment, status FROM labelled_posts""")

COUNT_SEGMENTS = _WITH_ALL + ", src AS (SELECT * FROM capped)," + LABELLED_CTE + """
SELECT run_id, count(*) FILTER (WHERE segment = 'seeker') AS seekers,
       count(*) FILTER (WHERE segment = 'renter') AS renters, count(*) AS total
FROM labelled_posts GROUP BY run_id
UNION ALL
SELECT NULL, count(*) FILTER (WHERE segment = 'seeker'), count(*) FILTER (WHERE segment = 'renter'), count(*)
FROM labelled_posts"""

REVIEW_AGREEMENT = ("WITH " + LEXICON_CTE + ", src AS (SELECT DISTINCT run_id, group_id, seq, content, review_label "
                    "FROM observations WHERE review_label IS NOT NULL)," + LABELLED_CTE + """
SELECT review_label, coalesce(status, 'seeker') AS status, count(*) AS n FROM labelled_posts GROUP BY ALL""")

AUDIT_LINKS = """
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE post_link IS NULL) AS null_links,
       count(*) FILTER (WHERE post_link IS NOT NULL) AS remaining
FROM (SELECT DISTINCT * FROM observations) GROUP BY run_id"""

GROUP_ACTIVITY = """
SELECT group_id, count(DISTINCT run_id) AS runs, count(*) AS observed,
       count(DISTINCT post_link) FILTER (WHERE post_link <> '') AS distinct_links,
       count(DISTINCT author) AS distinct_authors,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM (SELECT DISTINCT * FROM observations) GROUP BY group_id"""

REPOSTED_LINKS = _WITH_ALL + """
SELECT post_link, count(DISTINCT run_id) AS n_runs, count(DISTINCT group_id) AS n_groups,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM capped GROUP BY post_link HAVING count(DISTINCT run_id) >= 2"""

AGENT_AUTHOR_COUNTS = _WITH_ALL + ", src AS (SELECT * FROM capped)," + LABELLED_CTE + """
SELECT author, count(*) AS count FROM labelled_posts
WHERE segment = 'renter' AND status = 'agent' AND author IS NOT NULL GROUP BY author"""
