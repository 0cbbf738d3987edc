"""Reference SQL for DuckDB, one constant per job, named for what it computes.

Each statement reads the landed tables registered as views under their own
names (listings, comment_nodes, annotated_tweets and so on) and states the job's result
independently of the Spark code, with windows, recursive CTEs and plain
grouping. The tests run both and compare the rows.
"""

# Spark's default English stop-word list (StopWordsRemover, 181 words), in its
# own order.
STOP_WORDS = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for',
    'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after',
    'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under',
    'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all',
    'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not',
    'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don',
    'should', 'now', "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", 'cannot', 'could', "here's", "how's", "let's",
    'ought', "that's", "there's", "what's", "when's", "where's", "who's", "why's", 'would'
)

STOP_LIST = "(" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + ")"
TOKENS = "regexp_extract_all(lower({col}), '[a-z0-9_]+')"
PACIFIC = "timezone('America/Los_Angeles', to_timestamp({col}))"
GONE = "('[deleted]', '[removed]')"
BUCKET = "(('0x' || substr(md5('42:' || CAST({col} AS VARCHAR)), 1, 8))::BIGINT % 100)"

CURRENT_LANDING = """
cur AS (
  SELECT feed, snapshot_date, fetched_at, landed_at
  FROM (SELECT DISTINCT feed, snapshot_date, fetched_at, landed_at FROM listings)
  QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date
                             ORDER BY fetched_at DESC, landed_at DESC) = 1),
land AS (
  SELECT DISTINCT l.* FROM listings l JOIN cur USING (feed, snapshot_date, fetched_at, landed_at)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, snapshot_date ORDER BY listing_pos, id) AS rk
  FROM land),
top AS (SELECT * FROM ranked WHERE rk <= 25)"""

TOP_POSTS = f"""
WITH {CURRENT_LANDING}
SELECT feed, snapshot_date, rk::INT AS rank, id, listing_pos, score FROM top
"""

LISTING_OVERLAP = f"""
WITH {CURRENT_LANDING},
sizes AS (SELECT feed, snapshot_date, count(*) AS n FROM top GROUP BY ALL),
common AS (
  SELECT a.feed, a.snapshot_date, count(*) AS c
  FROM top a JOIN top b ON a.feed = b.feed AND a.id = b.id AND b.snapshot_date = a.snapshot_date - 1
  GROUP BY ALL)
SELECT t.feed, t.snapshot_date, t.n AS n_today, y.n AS n_yesterday,
       coalesce(c.c, 0)::BIGINT AS n_common,
       coalesce(c.c, 0) / (t.n + y.n - coalesce(c.c, 0)) AS jaccard
FROM sizes t JOIN sizes y ON y.feed = t.feed AND y.snapshot_date = t.snapshot_date - 1
LEFT JOIN common c ON c.feed = t.feed AND c.snapshot_date = t.snapshot_date
"""

POST_PERSISTENCE = f"""
WITH {CURRENT_LANDING},
runs AS (
  SELECT id, feed, snapshot_date, rk,
         snapshot_date - (row_number() OVER (PARTITION BY id, feed ORDER BY snapshot_date))::INT AS grp
  FROM top),
lens AS (SELECT id, feed, grp, count(*) AS len FROM runs GROUP BY ALL),
longest AS (SELECT id, feed, max(len) AS longest_run FROM lens GROUP BY ALL)
SELECT r.id, r.feed, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(*) AS n_days, any_value(l.longest_run)::BIGINT AS longest_run, min(rk)::INT AS best_rank
FROM runs r JOIN longest l USING (id, feed)
GROUP BY r.id, r.feed
"""

RANK_MOVEMENT = f"""
WITH {CURRENT_LANDING}
SELECT a.feed, a.snapshot_date, a.id, a.rk::INT AS rank, b.rk::INT AS previous_rank,
       (b.rk - a.rk)::INT AS movement, a.score - b.score AS score_delta
FROM ranked a JOIN ranked b
  ON a.feed = b.feed AND a.id = b.id AND b.snapshot_date = a.snapshot_date - 1
"""

CROSS_FEED_POSTS = f"""
WITH {CURRENT_LANDING}
SELECT a.snapshot_date, a.id, a.listing_pos AS rank_all, min(o.listing_pos) AS best_other_pos,
       count(DISTINCT o.feed) AS n_other_feeds, bool_or(o.feed = o.subreddit) AS in_own_feed
FROM land a JOIN land o ON a.snapshot_date = o.snapshot_date AND a.id = o.id AND o.feed <> 'all'
WHERE a.feed = 'all'
GROUP BY a.snapshot_date, a.id, a.listing_pos
"""

LINK_DOMAINS = """
WITH p AS (
  SELECT DISTINCT feed, id,
         nullif(lower(regexp_replace(regexp_extract(url, '://([^/?]*)', 1), ':[0-9]*$', '')), '')
           AS domain
  FROM listings),
totals AS (SELECT feed, count(DISTINCT id) AS n FROM listings GROUP BY feed)
SELECT p.feed, p.domain, count(DISTINCT p.id) AS n_posts, count(DISTINCT p.id) / any_value(t.n) AS share
FROM p JOIN totals t USING (feed)
GROUP BY p.feed, p.domain
"""

POSTS_PER_LOCAL_DAY = f"""
WITH p AS (SELECT id, min(created) AS created FROM listings GROUP BY id)
SELECT {PACIFIC.format(col='created')}::DATE AS local_day,
       hour({PACIFIC.format(col='created')})::INT AS local_hour, count(*) AS n_posts
FROM p GROUP BY ALL
"""

POST_HISTORY = """
WITH one AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id, feed, fetched_at ORDER BY landed_at DESC) = 1)
SELECT id, feed, fetched_at, snapshot_date, listing_pos, score, num_comments,
       (epoch(fetched_at) - created) / 3600.0 AS age_hours,
       score - lag(score) OVER (PARTITION BY id, feed ORDER BY fetched_at) AS score_change
FROM one
"""

POSTS_PROJECT = f"""
SELECT title, score, id, subreddit, url, num_comments, selftext AS body,
       to_timestamp(created) AS created_utc, {PACIFIC.format(col='created')} AS created_local,
       ((epoch({PACIFIC.format(col='created')}) - created) / 60)::INT AS utc_offset_minutes,
       feed, snapshot_date
FROM listings
"""

MISSING_SNAPSHOT_DAYS = """
WITH d AS (SELECT DISTINCT feed, snapshot_date FROM listings),
r AS (SELECT feed, min(snapshot_date) AS a, max(snapshot_date) AS b FROM d GROUP BY feed),
cal AS (SELECT feed, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM r),
miss AS (SELECT c.feed, c.day FROM cal c ANTI JOIN d ON d.feed = c.feed AND d.snapshot_date = c.day),
g AS (SELECT feed, day, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS grp
      FROM miss)
SELECT feed, day AS missing_date, (count(*) OVER (PARTITION BY feed, grp))::INT AS gap_length FROM g
"""

LISTING_POSITION_GAPS = """
WITH r AS (SELECT DISTINCT feed, snapshot_date, landed_at, id, listing_pos FROM listings),
s AS (
  SELECT feed, snapshot_date, landed_at, count(DISTINCT id) AS n_posts, max(listing_pos) AS max_pos,
         count(DISTINCT listing_pos) FILTER (WHERE listing_pos >= 1) AS present
  FROM r GROUP BY ALL),
rep AS (
  SELECT feed, snapshot_date, landed_at, count(*) AS repeated_pos
  FROM (SELECT feed, snapshot_date, landed_at, listing_pos FROM r GROUP BY ALL
        HAVING count(DISTINCT id) > 1)
  GROUP BY ALL)
SELECT s.feed, s.snapshot_date, s.landed_at, s.n_posts, s.max_pos,
       greatest(s.max_pos - s.present, 0)::BIGINT AS missing,
       coalesce(rep.repeated_pos, 0)::BIGINT AS repeated_pos
FROM s LEFT JOIN rep USING (feed, snapshot_date, landed_at)
WHERE greatest(s.max_pos - s.present, 0) > 0 OR coalesce(rep.repeated_pos, 0) > 0
"""

LISTING_VALIDATION = """
WITH checked AS (
  SELECT id, feed, snapshot_date, landed_at, listing_pos, [
    CASE WHEN coalesce(regexp_matches(id, '^[0-9a-z]{5,8}$'), false) THEN NULL ELSE 'R1' END,
    CASE WHEN coalesce(num_comments >= 0, false) THEN NULL ELSE 'R2' END,
    CASE WHEN coalesce(listing_pos >= 1, false) THEN NULL ELSE 'R3' END,
    CASE WHEN coalesce(to_timestamp(created) <= fetched_at, false) THEN NULL ELSE 'R4' END,
    CASE WHEN coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)
         THEN NULL ELSE 'R5' END,
    CASE WHEN coalesce(source_file = feed || '_posts_' || strftime(snapshot_date, '%Y-%m-%d') || '.csv',
                       false) THEN NULL ELSE 'R6' END,
    CASE WHEN coalesce((fetched_at AT TIME ZONE 'UTC')::DATE IN (snapshot_date, snapshot_date + 1),
                       false) THEN NULL ELSE 'R7' END] AS rules
  FROM listings)
SELECT id, feed, snapshot_date, landed_at, listing_pos, rule
FROM (SELECT *, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL
"""

COMMENTS_FLATTEN = f"""
WITH {CURRENT_LANDING}
SELECT DISTINCT c.feed, c.snapshot_date, c.post_id, c.comment_id, c.body AS comment
FROM comment_nodes c JOIN top t
  ON c.feed = t.feed AND c.snapshot_date = t.snapshot_date AND c.post_id = t.id
 AND c.fetched_at = t.fetched_at
WHERE c.kind = 'comment'
"""

POSTS_COMMENTS_JOIN = """
WITH p AS (
  SELECT id, feed, snapshot_date, fetched_at, title, subreddit, score, listing_pos FROM listings
  QUALIFY row_number() OVER (PARTITION BY id, feed, snapshot_date, fetched_at
                             ORDER BY landed_at DESC) = 1),
c AS (SELECT DISTINCT comment_id, feed, snapshot_date, fetched_at, post_id, body
      FROM comment_nodes WHERE kind = 'comment')
SELECT c.comment_id, c.feed, c.snapshot_date, c.fetched_at, c.post_id, c.body, p.title, p.subreddit,
       p.score AS post_score, p.listing_pos
FROM c LEFT JOIN p ON p.id = c.post_id AND p.feed = c.feed AND p.snapshot_date = c.snapshot_date
                  AND p.fetched_at = c.fetched_at
"""

FEED_DAILY_SUMMARY = f"""
WITH {CURRENT_LANDING},
ps AS (SELECT feed, snapshot_date, count(DISTINCT id) AS n_posts, avg(score) AS mean_score,
              max(score) AS max_score FROM land GROUP BY ALL),
cn AS (SELECT DISTINCT c.* FROM comment_nodes c JOIN cur USING (feed, snapshot_date, fetched_at)),
cs AS (SELECT feed, snapshot_date,
              count(*) FILTER (WHERE kind = 'comment') AS n_comments,
              count(*) FILTER (WHERE kind = 'comment' AND body IN {GONE}) AS n_gone,
              count(*) FILTER (WHERE kind = 'more') AS n_placeholders
       FROM cn GROUP BY ALL)
SELECT ps.feed, ps.snapshot_date, n_posts, mean_score, max_score,
       coalesce(n_comments, 0)::BIGINT AS n_comments, coalesce(n_gone, 0)::BIGINT AS n_gone,
       coalesce(n_placeholders, 0)::BIGINT AS n_placeholders
FROM ps LEFT JOIN cs USING (feed, snapshot_date)
"""

COMMUNITY_ACTIVITY = f"""
WITH p AS (
  SELECT id, min(subreddit) AS subreddit,
         strftime({PACIFIC.format(col='min(created)')}, '%Y-%m') AS month
  FROM listings GROUP BY id),
c AS (SELECT post_id, count(DISTINCT comment_id) AS n FROM comment_nodes
      WHERE kind = 'comment' GROUP BY post_id)
SELECT subreddit, month, count(*) AS n_posts, coalesce(sum(n), 0)::BIGINT AS n_comments,
       coalesce(sum(n), 0) / count(*) AS mean_comments
FROM p LEFT JOIN c ON c.post_id = p.id
GROUP BY ALL
"""

LATEST_COMMENT = """
lv AS (
  SELECT * FROM comment_nodes WHERE kind = 'comment'
  QUALIFY row_number() OVER (PARTITION BY comment_id
                             ORDER BY fetched_at DESC, landed_at DESC, post_id DESC,
                                      body DESC, snapshot_date DESC) = 1)"""

DELETED_COMMENT_SHARE = f"""
WITH {LATEST_COMMENT},
p AS (SELECT id, min(subreddit) AS subreddit FROM listings GROUP BY id)
SELECT p.subreddit, date_trunc('week', lv.snapshot_date)::DATE AS week, count(*) AS n_comments,
       count(*) FILTER (WHERE body = '[deleted]') AS n_deleted,
       count(*) FILTER (WHERE body = '[removed]') AS n_removed,
       (count(*) FILTER (WHERE body = '[deleted]') + count(*) FILTER (WHERE body = '[removed]'))
         / count(*) AS gone_share
FROM lv LEFT JOIN p ON p.id = lv.post_id
GROUP BY ALL
"""

EDITED_COMMENTS = """
WITH v AS (
  SELECT comment_id, fetched_at, post_id, body FROM comment_nodes WHERE kind = 'comment'
  QUALIFY row_number() OVER (PARTITION BY comment_id, fetched_at
                             ORDER BY landed_at DESC, post_id DESC, body DESC) = 1),
p AS (
  SELECT comment_id, post_id, lag(fetched_at) OVER w AS from_fetched_at, fetched_at AS to_fetched_at,
         lag(body) OVER w AS old_body, body AS new_body
  FROM v WINDOW w AS (PARTITION BY comment_id ORDER BY fetched_at))
SELECT comment_id, from_fetched_at, to_fetched_at, post_id, old_body, new_body,
       CASE WHEN new_body = '[deleted]' THEN 'deleted' WHEN new_body = '[removed]' THEN 'removed'
            ELSE 'edited' END AS change
FROM p WHERE from_fetched_at IS NOT NULL AND old_body IS DISTINCT FROM new_body
"""

COMMENT_SCORE_GROWTH = """
WITH per AS (
  SELECT comment_id, count(DISTINCT fetched_at) AS nf,
         arg_min_null(score, fetched_at) AS first_score,
         arg_max_null(score, fetched_at) AS last_score,
         min(fetched_at) AS first_fetch, arg_min_null(created, fetched_at) AS created
  FROM comment_nodes WHERE kind = 'comment' GROUP BY comment_id)
SELECT CASE WHEN created IS NOT NULL
            THEN least(floor(((epoch(first_fetch) - created) / 3600.0) / 6) * 6, 48) END::INT AS age_bucket,
       count(*) AS n_comments, avg(last_score - first_score) AS mean_change,
       avg(CASE WHEN last_score < first_score THEN 1.0 ELSE 0.0 END) AS share_dropped
FROM per WHERE nf >= 2 GROUP BY 1
"""

DUPLICATE_COMMENT_BODIES = f"""
WITH {LATEST_COMMENT}
SELECT body, count(*) AS n_comments, count(DISTINCT post_id) AS n_posts,
       to_timestamp(min(created)) AS first_created
FROM lv WHERE body IS NOT NULL AND body NOT IN {GONE}
GROUP BY body HAVING count(*) >= 2
"""

CREATED_LOCAL_TIME = f"""
WITH c AS (SELECT comment_id, min(created) AS created FROM comment_nodes
           WHERE created IS NOT NULL GROUP BY comment_id)
SELECT comment_id, to_timestamp(created) AS created_utc,
       strftime({PACIFIC.format(col='created')}, '%Y-%m-%d %H:%M:%S') AS local_wall,
       ((epoch({PACIFIC.format(col='created')}) - created) / 60)::INT AS utc_offset_minutes
FROM c
"""

ORPHAN_COMMENTS = """
WITH n AS (SELECT DISTINCT * FROM comment_nodes)
SELECT post_id, feed, snapshot_date, fetched_at, count(*) AS n_nodes,
       count(*) FILTER (WHERE kind = 'comment') AS n_comments
FROM n
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = n.post_id AND l.feed = n.feed
                  AND l.snapshot_date = n.snapshot_date AND l.fetched_at = n.fetched_at)
GROUP BY ALL
"""

COMMENT_COUNT_RECONCILIATION = """
WITH p AS (
  SELECT id, feed, snapshot_date, fetched_at, num_comments FROM listings
  QUALIFY row_number() OVER (PARTITION BY id, feed, snapshot_date, fetched_at
                             ORDER BY landed_at DESC, num_comments DESC) = 1),
n AS (SELECT post_id, feed, snapshot_date, fetched_at,
             count(*) FILTER (WHERE kind = 'comment') AS f, count(*) FILTER (WHERE kind = 'more') AS m
      FROM (SELECT DISTINCT * FROM comment_nodes) GROUP BY ALL)
SELECT p.id, p.feed, p.snapshot_date, p.fetched_at, p.num_comments AS reported,
       coalesce(n.f, 0)::BIGINT AS fetched, coalesce(n.m, 0)::BIGINT AS placeholders,
       p.num_comments - coalesce(n.f, 0) AS gap
FROM p LEFT JOIN n ON n.post_id = p.id AND n.feed = p.feed AND n.snapshot_date = p.snapshot_date
                  AND n.fetched_at = p.fetched_at
"""

TOP_TERMS_BY_FEED = f"""
WITH r AS (SELECT DISTINCT * FROM comment_nodes WHERE kind = 'comment' AND body IS NOT NULL),
l AS (SELECT feed, snapshot_date, post_id, max(fetched_at) AS f FROM r GROUP BY ALL),
k AS (SELECT r.* FROM r JOIN l ON r.feed = l.feed AND r.snapshot_date = l.snapshot_date
                             AND r.post_id = l.post_id AND r.fetched_at = l.f),
t AS (SELECT feed, snapshot_date, unnest({TOKENS.format(col='body')}) AS term FROM k),
c AS (SELECT feed, snapshot_date, term, count(*) AS n FROM t WHERE term NOT IN {STOP_LIST} GROUP BY ALL)
SELECT feed, snapshot_date, rk::INT AS rank, term, n
FROM (SELECT *, row_number() OVER (PARTITION BY feed, snapshot_date ORDER BY n DESC, term) AS rk
      FROM c)
WHERE rk <= 10
"""

THREAD_VELOCITY = f"""
WITH {LATEST_COMMENT},
p AS (SELECT id, min(subreddit) AS subreddit, min(created) AS post_created FROM listings
      GROUP BY id),
sizes AS (SELECT subreddit, count(*) AS listed_posts FROM p GROUP BY subreddit),
timed AS (SELECT p.subreddit, lv.post_id,
                 floor((lv.created - p.post_created) / 3600)::INT AS hour_offset
          FROM lv JOIN p ON p.id = lv.post_id)
SELECT t.subreddit, t.hour_offset, count(*) AS n_comments, count(DISTINCT t.post_id) AS n_posts,
       count(*) / any_value(s.listed_posts) AS comments_per_post
FROM timed t JOIN sizes s USING (subreddit)
WHERE t.hour_offset >= 0 AND t.hour_offset < 24
GROUP BY t.subreddit, t.hour_offset
"""

ROW_COUNT = """
SELECT 'listings' AS table_name, count(*) AS n_rows FROM listings
UNION ALL SELECT 'comment_nodes', count(*) FROM comment_nodes
UNION ALL SELECT 'annotated_tweets', count(*) FROM annotated_tweets
"""

FILE_NAME_PATTERN = r"^(.+)_(posts|comments)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"

FILE_NAME_PARTITIONS = f"""
WITH f AS (SELECT source_file FROM listings UNION SELECT source_file FROM comment_nodes),
p AS (SELECT source_file,
             regexp_matches(source_file, '{FILE_NAME_PATTERN}')
             AND try_strptime(regexp_extract(source_file, '{FILE_NAME_PATTERN}', 3), '%Y-%m-%d')
                 IS NOT NULL AS ok
      FROM f)
SELECT source_file,
       CASE WHEN ok THEN regexp_extract(source_file, '{FILE_NAME_PATTERN}', 1) END AS feed,
       CASE WHEN ok THEN regexp_extract(source_file, '{FILE_NAME_PATTERN}', 2) END AS kind,
       CASE WHEN ok THEN strptime(regexp_extract(source_file, '{FILE_NAME_PATTERN}', 3),
                                  '%Y-%m-%d')::DATE END AS file_date
FROM p
"""


def _landing_duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, s.feed, s.snapshot_date, s.n_landings, s.n_rows,
       d.n_distinct_rows, s.n_rows - d.n_distinct_rows AS n_exact_repeats
FROM (SELECT feed, snapshot_date, count(DISTINCT landed_at) AS n_landings, count(*) AS n_rows
      FROM {table} GROUP BY ALL) s
JOIN (SELECT feed, snapshot_date, count(*) AS n_distinct_rows
      FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL) d USING (feed, snapshot_date)
WHERE s.n_landings > 1 OR s.n_rows > d.n_distinct_rows"""


LANDING_DUPLICATES = _landing_duplicates("listings") + "\nUNION ALL" + \
    _landing_duplicates("comment_nodes") + "\n"


def _late_landings(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, source_file, landed_at, min(feed) AS feed,
       min(snapshot_date) AS snapshot_date,
       (epoch(landed_at) - epoch(min(fetched_at))) / 3600.0 AS late_hours, count(*) AS n_rows
FROM {table} GROUP BY source_file, landed_at
HAVING (epoch(landed_at) - epoch(min(fetched_at))) / 3600.0 > 24"""


LATE_LANDINGS = _late_landings("listings") + "\nUNION ALL" + _late_landings("comment_nodes") + "\n"

COLLECTION_APPEND = """
SELECT feed, snapshot_date,
       (count(*) * CASE WHEN snapshot_date = (SELECT max(snapshot_date) FROM listings)
                        THEN 2 ELSE 1 END)::BIGINT AS n_rows
FROM listings GROUP BY feed, snapshot_date
"""

COLLECTION_DROP = """
SELECT id, feed, snapshot_date, listing_pos, landed_at FROM listings
WHERE feed = 'all' AND snapshot_date = (SELECT max(snapshot_date) FROM listings WHERE feed = 'all')
"""

COLLECTION_UPDATE = f"""
SELECT id, feed, snapshot_date, landed_at,
       CASE WHEN selftext IN {GONE} THEN NULL ELSE selftext END AS selftext,
       CASE WHEN selftext IN {GONE} THEN true END AS moderated
FROM listings
"""


def _dedup(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, b.snapshot_date, b.n_before, coalesce(a.n_after, 0)::BIGINT AS n_after
FROM (SELECT snapshot_date, count(*) AS n_before FROM {table} GROUP BY ALL) b
LEFT JOIN (SELECT snapshot_date, count(*) AS n_after FROM (SELECT DISTINCT * FROM {table})
           GROUP BY ALL) a USING (snapshot_date)"""


COLLECTION_DEDUP = _dedup("listings") + "\nUNION ALL" + _dedup("comment_nodes") + "\n"

COLLECTION_COUNT = f"""
SELECT snapshot_date,
       count(*) FILTER (WHERE kind = 'comment' AND body IS NOT NULL AND body NOT IN {GONE})
         AS n_matching
FROM comment_nodes GROUP BY snapshot_date
"""

COLLECTION_FIND = """
SELECT comment_id, body, score, snapshot_date FROM comment_nodes
WHERE kind = 'comment' AND score >= 100 AND post_id = 'x2qxvk'
"""

COLLECTION_EXPORT_JSON = """
SELECT comment_id, post_id, parent_id, kind, body, score, created, feed, source_file, snapshot_date
FROM comment_nodes
"""

LABELLED_TEXTS_LOAD = "SELECT id, tweet, class FROM annotated_tweets"

CSV_SINK = "SELECT comment_id, post_id, kind, body FROM comment_nodes"

SNAPSHOT_SINK = """
WITH last AS (
  SELECT feed, snapshot_date, landed_at, fetched_at
  FROM (SELECT DISTINCT feed, snapshot_date, landed_at, fetched_at FROM listings)
  QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date
                             ORDER BY landed_at DESC, fetched_at DESC) = 1)
SELECT id, feed, snapshot_date, listing_pos, score, landed_at
FROM (SELECT DISTINCT l.* FROM listings l JOIN last USING (feed, snapshot_date, landed_at, fetched_at))
"""

FEED_DAY_ALL = """
day AS (SELECT max(snapshot_date) AS d FROM listings WHERE feed = 'all'),
chosen AS (SELECT l.* FROM listings l, day WHERE l.feed = 'all' AND l.snapshot_date = day.d),
pick AS (SELECT fetched_at, landed_at FROM chosen ORDER BY fetched_at DESC, landed_at DESC LIMIT 1),
posts AS (SELECT DISTINCT c.* FROM chosen c JOIN pick USING (fetched_at, landed_at)),
nodes AS (SELECT DISTINCT n.* FROM comment_nodes n, day
          WHERE n.feed = 'all' AND n.snapshot_date = day.d
            AND n.fetched_at IN (SELECT fetched_at FROM pick))"""

SNAPSHOT_SCAN = f"""
WITH {FEED_DAY_ALL}
SELECT 'post' AS row_kind, id AS post_id, NULL::VARCHAR AS comment_id, listing_pos,
       NULL::VARCHAR AS kind FROM posts
UNION ALL
SELECT 'comment', post_id, comment_id, NULL::BIGINT, kind FROM nodes
"""

DAILY_SNAPSHOT_INGEST = f"""
WITH {FEED_DAY_ALL},
top AS (SELECT * FROM posts QUALIFY row_number() OVER (ORDER BY listing_pos, id) <= 25),
cm AS (SELECT * FROM nodes WHERE kind = 'comment' AND post_id IN (SELECT id FROM top)
       QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY landed_at DESC) = 1)
SELECT 'post' AS row_kind, feed, snapshot_date, id AS post_id, NULL::VARCHAR AS comment_id, title,
       score, subreddit, url, num_comments, selftext AS body, to_timestamp(created) AS created,
       NULL::VARCHAR AS comment
FROM top
UNION ALL
SELECT 'comment', feed, snapshot_date, post_id, comment_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       body
FROM cm
"""

BINARY_LABELS = """
SELECT id, class, (class IS NOT DISTINCT FROM '1')::INT AS hate_speech,
       (class IS NOT DISTINCT FROM '2')::INT AS offensive_language
FROM annotated_tweets
"""

DROP_NULL_TEXT = "SELECT id, tweet, class FROM annotated_tweets WHERE tweet IS NOT NULL"

TASK_PROJECTION = """
SELECT id, 'hate_speech' AS target, tweet, (class IS NOT DISTINCT FROM '1')::INT AS label
FROM annotated_tweets WHERE tweet IS NOT NULL
UNION ALL
SELECT id, 'offensive_language', tweet, (class IS NOT DISTINCT FROM '2')::INT
FROM annotated_tweets WHERE tweet IS NOT NULL
"""

LABEL_DISTRIBUTION = """
SELECT class, count(*) AS n_rows, count(*) FILTER (WHERE tweet IS NULL) AS n_null_tweet,
       count(*) / (SELECT count(*) FROM annotated_tweets) AS share,
       (class IS NOT DISTINCT FROM '1')::INT AS hate_speech,
       (class IS NOT DISTINCT FROM '2')::INT AS offensive_language
FROM annotated_tweets GROUP BY class
"""

TWEET_LABEL_CONFLICTS = """
SELECT tweet, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT class) FILTER (WHERE class IS NOT NULL)), []) AS classes,
       count(*) FILTER (WHERE class IS NULL) AS n_null_class,
       count(DISTINCT class) >= 2 AS conflict, min(id) AS min_id
FROM annotated_tweets WHERE tweet IS NOT NULL
GROUP BY tweet HAVING count(*) >= 2
"""

LABEL_QUARANTINE = """
SELECT id,
       CASE WHEN tweet IS NOT NULL AND coalesce(class IN ('0', '1', '2'), false)
            THEN 'clean' ELSE 'quarantined' END AS status,
       list_filter([CASE WHEN NOT coalesce(class IN ('0', '1', '2'), false) THEN 'bad_class' END,
                    CASE WHEN tweet IS NULL THEN 'null_tweet' END], lambda x: x IS NOT NULL) AS reasons
FROM annotated_tweets
"""

PREVIEW = """
SELECT row_number() OVER (ORDER BY id)::INT AS rank, id, tweet, class
FROM annotated_tweets ORDER BY id LIMIT 20
"""

TRAIN_VAL_TEST_SPLIT = f"""
SELECT id, {BUCKET.format(col='id')}::INT AS bucket,
       CASE WHEN {BUCKET.format(col='id')} < 64 THEN 'train'
            WHEN {BUCKET.format(col='id')} < 80 THEN 'validation' ELSE 'test' END AS split
FROM annotated_tweets
"""

TOKENIZE = f"""
SELECT id, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS token
FROM (SELECT id, {TOKENS.format(col='tweet')} AS toks FROM annotated_tweets WHERE tweet IS NOT NULL)
"""

REMOVE_STOP_WORDS = f"""
SELECT id, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS token
FROM (SELECT id, list_filter({TOKENS.format(col='tweet')}, lambda t: t NOT IN {STOP_LIST}) AS toks
      FROM annotated_tweets WHERE tweet IS NOT NULL)
"""

STOP_WORD_SHARE = f"""
WITH t AS (SELECT class, {TOKENS.format(col='tweet')} AS toks FROM annotated_tweets
           WHERE tweet IS NOT NULL)
SELECT class, count(*) AS n_texts, sum(len(toks))::BIGINT AS n_tokens,
       sum(len(list_filter(toks, lambda x: x IN {STOP_LIST})))::BIGINT AS n_removed,
       CASE WHEN sum(len(toks)) > 0
            THEN sum(len(list_filter(toks, lambda x: x IN {STOP_LIST}))) / sum(len(toks)) END
         AS removed_share
FROM t GROUP BY class
"""

THREAD_NODES = """
nodes AS (
  SELECT comment_id, post_id, parent_id FROM comment_nodes WHERE kind = 'comment'
  QUALIFY row_number() OVER (PARTITION BY comment_id
                             ORDER BY fetched_at DESC, landed_at DESC, post_id DESC,
                                      parent_id DESC) = 1)"""

THREAD_WALK = f"""
WITH RECURSIVE {THREAD_NODES},
walk(comment_id, root_id, depth) AS (
  SELECT comment_id, comment_id, 1 FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT n.comment_id, w.root_id, w.depth + 1 FROM nodes n JOIN walk w ON n.parent_id = w.comment_id),
tree AS (SELECT n.comment_id, n.post_id, n.parent_id, w.depth, w.root_id
         FROM nodes n LEFT JOIN walk w USING (comment_id))"""

COMMENT_THREAD_DEPTH = f"""
{THREAD_WALK}
SELECT comment_id, post_id, depth::INT AS depth, root_id FROM tree
"""

THREAD_SIZE_STATS = f"""
{THREAD_WALK},
roots AS (SELECT post_id, max(n) AS largest FROM (SELECT post_id, root_id, count(*) AS n FROM tree
          WHERE root_id IS NOT NULL GROUP BY ALL) GROUP BY post_id),
more AS (SELECT post_id, count(DISTINCT comment_id) AS n FROM comment_nodes WHERE kind = 'more'
         GROUP BY post_id)
SELECT t.post_id, count(*) AS n_comments, count(*) FILTER (WHERE parent_id IS NULL) AS n_top_level,
       max(depth)::INT AS max_depth, count(*) FILTER (WHERE depth IS NULL) AS n_unresolved,
       coalesce(any_value(more.n), 0)::BIGINT AS n_placeholders,
       coalesce(any_value(roots.largest), 0)::BIGINT AS largest_root_size
FROM tree t LEFT JOIN more USING (post_id) LEFT JOIN roots USING (post_id)
GROUP BY t.post_id
"""

REPLY_COUNTS = f"""
WITH RECURSIVE {THREAD_NODES},
anc(comment_id, ancestor) AS (
  SELECT comment_id, parent_id FROM nodes WHERE parent_id IS NOT NULL
  UNION
  SELECT a.comment_id, n.parent_id FROM anc a JOIN nodes n ON n.comment_id = a.ancestor
  WHERE n.parent_id IS NOT NULL),
direct AS (SELECT parent_id AS comment_id, count(*) AS n_replies FROM nodes
           WHERE parent_id IS NOT NULL GROUP BY 1),
below AS (SELECT ancestor AS comment_id, count(*) AS n_descendants FROM anc GROUP BY 1)
SELECT n.comment_id, n.post_id, d.n_replies, b.n_descendants
FROM nodes n JOIN direct d USING (comment_id) JOIN below b USING (comment_id)
"""

LATEST_POST_STATE = """
WITH lv AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, feed) = 1),
agg AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
               count(DISTINCT feed || chr(1) || CAST(snapshot_date AS VARCHAR)) AS n_snapshots
        FROM listings GROUP BY id)
SELECT lv.id, title, subreddit, url, selftext, to_timestamp(created) AS created_utc, score,
       num_comments, first_seen, last_seen, n_snapshots
FROM lv JOIN agg USING (id)
"""

LATEST_COMMENT_STATE = f"""
WITH r AS (SELECT * FROM comment_nodes WHERE kind = 'comment'),
lv AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY comment_id
                                                  ORDER BY fetched_at DESC, landed_at DESC, feed) = 1),
lt AS (SELECT comment_id, body FROM r WHERE body IS NULL OR body NOT IN {GONE}
       QUALIFY row_number() OVER (PARTITION BY comment_id
                                  ORDER BY fetched_at DESC, landed_at DESC, feed) = 1),
nv AS (SELECT comment_id, count(DISTINCT fetched_at) AS n FROM r GROUP BY 1)
SELECT lv.comment_id, lv.post_id, lv.parent_id, lv.body, lv.score,
       to_timestamp(lv.created) AS created_utc, coalesce(lv.body IN {GONE}, false) AS gone,
       lt.body AS last_text, nv.n AS n_versions
FROM lv LEFT JOIN lt USING (comment_id) JOIN nv USING (comment_id)
"""

def naive_bayes_model(vocab_scope: str = "train") -> str:
    """CTEs of the multinomial Naive Bayes models, in closed form.

    lab: non-null texts with bucket and flags; terms: one row per kept token;
    vocab: top 262,144 terms (ties by term); prior and weights per target and
    class, with add-one smoothing on both.
    """
    vocab_rows = "WHERE bucket < 64" if vocab_scope == "train" else ""
    return f"""
lab AS (
  SELECT id, tweet, {BUCKET.format(col='id')} AS bucket,
         (class IS NOT DISTINCT FROM '1')::INT AS hate_speech,
         (class IS NOT DISTINCT FROM '2')::INT AS offensive_language
  FROM annotated_tweets WHERE tweet IS NOT NULL),
terms AS (
  SELECT id, term FROM (SELECT id, unnest({TOKENS.format(col='tweet')}) AS term FROM lab)
  WHERE term NOT IN {STOP_LIST}),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS idx, n
  FROM (SELECT term, count(*) AS n FROM terms JOIN lab USING (id) {vocab_rows} GROUP BY term)
  QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 262144),
tgt AS (
  SELECT id, bucket, 'hate_speech' AS target, hate_speech AS label FROM lab
  UNION ALL SELECT id, bucket, 'offensive_language', offensive_language FROM lab),
train AS (SELECT * FROM tgt WHERE bucket < 64),
cls AS (SELECT target, label, count(*) AS n FROM train GROUP BY ALL),
prior AS (SELECT target, label,
                 ln((n + 1.0) / (sum(n) OVER (PARTITION BY target) + 2)) AS log_prior FROM cls),
tc AS (SELECT target, label, term, count(*) AS n
       FROM train JOIN terms USING (id) JOIN vocab USING (term) GROUP BY ALL),
tot AS (SELECT target, label, sum(n) AS total FROM tc GROUP BY ALL),
weights AS (
  SELECT p.target, p.label, v.term, v.idx, p.log_prior, coalesce(tc.n, 0) AS n,
         ln((coalesce(tc.n, 0) + 1.0) / (coalesce(tot.total, 0) + (SELECT count(*) FROM vocab)))
           AS log_prob
  FROM prior p CROSS JOIN vocab v
  LEFT JOIN tc ON tc.target = p.target AND tc.label = p.label AND tc.term = v.term
  LEFT JOIN tot ON tot.target = p.target AND tot.label = p.label)"""


def class_scores(texts: str, text_terms: str) -> str:
    """Class scores of every (key, target): prior plus weights of known terms."""
    return f"""
grid AS (SELECT x.key, p.target, p.label AS c, p.log_prior FROM {texts} x CROSS JOIN prior p),
raw AS (
  SELECT g.key, g.target, g.c, any_value(g.log_prior) + coalesce(sum(w.log_prob), 0) AS raw
  FROM grid g LEFT JOIN {text_terms} t ON t.key = g.key
  LEFT JOIN weights w ON w.target = g.target AND w.label = g.c AND w.term = t.term
  GROUP BY g.key, g.target, g.c),
scored AS (
  SELECT key, target,
         max(raw) FILTER (WHERE c = 0) AS raw_0, max(raw) FILTER (WHERE c = 1) AS raw_1
  FROM raw GROUP BY key, target),
pred AS (
  SELECT key, target, raw_0, raw_1, 1 / (1 + exp(raw_0 - raw_1)) AS probability,
         raw_1 - raw_0 AS log_odds, (raw_1 > raw_0)::INT AS prediction
  FROM scored)"""


LABELLED_SCORES = class_scores("(SELECT id AS key FROM lab)", "(SELECT id AS key, term FROM terms)")


def _f1(pred_rows: str, group: str) -> str:
    return f"""
conf AS (
  SELECT {group},
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp1,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn1,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0
  FROM {pred_rows} GROUP BY {group}),
per_class AS (
  SELECT {group}, 0 AS label, tp0 + fp1 AS support, tp0 AS tp, fn1 AS fp, fp1 AS fn FROM conf
  UNION ALL
  SELECT {group}, 1, tp1 + fn1, tp1, fp1, fn1 FROM conf),
f1 AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM per_class)"""


LABELLED_PREDICTIONS = """
lp AS (
  SELECT p.key AS id, p.target, t.bucket,
         CASE WHEN t.bucket < 64 THEN 'train' WHEN t.bucket < 80 THEN 'validation'
              ELSE 'test' END AS split,
         t.label, p.raw_0, p.raw_1, p.probability, p.log_odds, p.prediction
  FROM pred p JOIN tgt t ON t.id = p.key AND t.target = p.target)"""


def _holdout(vocab_scope: str, with_terms: bool) -> str:
    n_terms = ", (SELECT count(*) FROM vocab) AS n_terms" if with_terms else ""
    return f"""
WITH {naive_bayes_model(vocab_scope)},{LABELLED_SCORES},{LABELLED_PREDICTIONS},
{_f1("(SELECT * FROM lp WHERE split = 'test')", "target")}
SELECT target, (SELECT count(*) FROM lab WHERE bucket < 64) AS n_train, sum(support) AS n_test
       {n_terms}, sum(support * f1) / sum(support) AS weighted_f1
FROM f1 GROUP BY target
"""


CLASSIFIER_HOLDOUT_F1 = _holdout("train", False)
CLASSIFIER_HOLDOUT_F1_ALL_VOCAB = _holdout("all", True)

PER_CLASS_F1 = f"""
WITH {naive_bayes_model()},{LABELLED_SCORES},{LABELLED_PREDICTIONS},
{_f1("(SELECT * FROM lp WHERE split = 'test')", "target")}
SELECT target, label::INT AS label, support, tp, fp, fn, precision, recall, f1 FROM f1
"""

WEIGHTED_F1 = f"""
WITH {naive_bayes_model()},{LABELLED_SCORES},{LABELLED_PREDICTIONS},
{_f1("lp", "target, split")}
SELECT target, split, sum(support) AS n_rows, sum(support * f1) / sum(support) AS weighted_f1
FROM f1 GROUP BY target, split
"""

NB_FIT = f"""
WITH {naive_bayes_model()}
SELECT target, label::INT AS label, term, log_prior, log_prob FROM weights
"""

NB_PREDICT = f"""
WITH {naive_bayes_model()},{LABELLED_SCORES},{LABELLED_PREDICTIONS}
SELECT id, target, label, raw_0, raw_1, probability, prediction FROM lp WHERE split = 'test'
"""

TWEET_SCORING = f"""
WITH {naive_bayes_model()},{LABELLED_SCORES},{LABELLED_PREDICTIONS}
SELECT id, target, split, label, prediction, probability, log_odds FROM lp
"""

VOCABULARY = f"""
WITH {naive_bayes_model()}
SELECT term, idx, n FROM vocab
"""

COUNT_VECTORS = f"""
WITH {naive_bayes_model()}
SELECT id, term, any_value(idx) AS idx, count(*) AS n FROM terms JOIN vocab USING (term)
GROUP BY id, term
"""

INDICATIVE_TERMS = f"""
WITH {naive_bayes_model()},
w AS (SELECT p.target, p.term, p.log_prob - q.log_prob AS weight, p.n AS n_pos, q.n AS n_neg
      FROM weights p JOIN weights q ON p.target = q.target AND p.term = q.term
      WHERE p.label = 1 AND q.label = 0)
SELECT target, rk::INT AS rank, term, weight, n_pos, n_neg
FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY weight DESC, term) AS rk FROM w)
WHERE rk <= 20
"""

COMMENT_TEXTS = """
ct AS (
  SELECT comment_id AS key, post_id, body FROM comment_nodes
  WHERE kind = 'comment' AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id
                             ORDER BY fetched_at DESC, landed_at DESC, post_id DESC,
                                      body DESC) = 1),
ct_terms AS (
  SELECT key, term FROM (SELECT key, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term
                         FROM ct)
  WHERE term NOT IN """ + STOP_LIST + ")"

COMMENT_SCORES = f"""
WITH {naive_bayes_model()},{COMMENT_TEXTS},{class_scores("ct", "ct_terms")},
sc AS (SELECT p.key AS comment_id, ct.post_id, p.target, p.prediction, p.probability, p.log_odds
       FROM pred p JOIN ct USING (key))"""

SCORE_COMMENTS = COMMENT_SCORES + """
SELECT comment_id, post_id, target, prediction, probability, log_odds FROM sc
"""

SCORED_THREAD_SUMMARY = COMMENT_SCORES + """
SELECT post_id, target, count(*) AS n_scored, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS flagged_share,
       avg(probability) AS mean_probability
FROM sc GROUP BY ALL
"""

COMMUNITY_FLAG_RANKING = COMMENT_SCORES + """,
p AS (SELECT id, min(subreddit) AS subreddit FROM listings GROUP BY id),
per AS (SELECT p.subreddit, sc.target, count(*) AS n,
               count(*) FILTER (WHERE sc.prediction = 1) AS k
        FROM sc JOIN p ON p.id = sc.post_id GROUP BY ALL HAVING count(*) >= 20),
w AS (SELECT subreddit, target, n, k, k / n AS ph,
             ((k / n) + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n) AS centre,
             1.96 * sqrt((k / n) * (1 - k / n) / n + 1.96 * 1.96 / (4 * n * n))
               / (1 + 1.96 * 1.96 / n) AS half
      FROM per)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY centre - half DESC, subreddit))::INT
         AS rank,
       subreddit, n AS n_scored, k AS n_flagged, ph AS flagged_share,
       centre - half AS wilson_low, centre + half AS wilson_high
FROM w
"""

FLAGGED_POSTS_TOP = COMMENT_SCORES + """,
th AS (SELECT post_id, target, count(*) AS n_scored,
              count(*) FILTER (WHERE prediction = 1) / count(*) AS flagged_share
       FROM sc GROUP BY ALL HAVING count(*) >= 20),
lp AS (SELECT id, title, subreddit FROM listings
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC,
                                  title DESC, subreddit DESC) = 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY target
                                    ORDER BY flagged_share DESC, n_scored DESC, post_id) AS rk
       FROM th)
SELECT target, rk::INT AS rank, post_id, lp.title, lp.subreddit, n_scored, flagged_share
FROM rk LEFT JOIN lp ON lp.id = rk.post_id WHERE rk <= 20
"""

CLASSIFIER_CALIBRATION = f"""
WITH {naive_bayes_model()},{LABELLED_SCORES},{LABELLED_PREDICTIONS}
SELECT target, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_texts,
       avg(probability) AS mean_probability, avg(label::DOUBLE) AS positive_rate
FROM lp WHERE split = 'test' GROUP BY ALL
"""

TREND_TEXTS = """
ct AS (
  SELECT comment_id AS key, post_id, body, created FROM comment_nodes
  WHERE kind = 'comment' AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id
                             ORDER BY fetched_at DESC, landed_at DESC, post_id DESC,
                                      body DESC, created DESC) = 1),
ct_terms AS (
  SELECT key, term FROM (SELECT key, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term
                         FROM ct)
  WHERE term NOT IN """ + STOP_LIST + ")"

FLAGGED_SHARE_TREND = f"""
WITH {naive_bayes_model()},{TREND_TEXTS},{class_scores("ct", "ct_terms")},
p AS (SELECT id, min(subreddit) AS subreddit FROM listings GROUP BY id)
SELECT p.subreddit, date_trunc('week', (to_timestamp(ct.created) AT TIME ZONE 'UTC')::DATE)::DATE
         AS week,
       pred.target, count(*) AS n_scored, count(*) FILTER (WHERE pred.prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE pred.prediction = 1) / count(*) AS flagged_share
FROM pred JOIN ct USING (key) LEFT JOIN p ON p.id = ct.post_id
GROUP BY ALL
"""

PROPAGATION_TEXTS = """
ct AS (
  SELECT comment_id AS key, post_id, parent_id, body FROM comment_nodes
  WHERE kind = 'comment' AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id
                             ORDER BY fetched_at DESC, landed_at DESC, post_id DESC,
                                      parent_id DESC, body DESC) = 1),
ct_terms AS (
  SELECT key, term FROM (SELECT key, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term
                         FROM ct)
  WHERE term NOT IN """ + STOP_LIST + ")"

FLAG_PROPAGATION = f"""
WITH {naive_bayes_model()},{PROPAGATION_TEXTS},{class_scores("ct", "ct_terms")},
sc AS (SELECT p.key AS comment_id, ct.parent_id, p.target, p.prediction
       FROM pred p JOIN ct USING (key))
SELECT r.target, par.prediction AS parent_flagged, count(*) AS n_replies,
       count(*) FILTER (WHERE r.prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE r.prediction = 1) / count(*) AS flagged_share
FROM sc r JOIN sc par ON par.comment_id = r.parent_id AND par.target = r.target
GROUP BY ALL
"""

HEATED_REPLY_CHAINS = f"""
{THREAD_WALK},
deep AS (SELECT post_id, comment_id, depth FROM tree WHERE depth IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY depth DESC, comment_id) = 1),
chain(post_id, chain_length, comment_id) AS (
  SELECT post_id, depth, comment_id FROM deep
  UNION ALL
  SELECT c.post_id, c.chain_length, n.parent_id FROM chain c JOIN nodes n
    ON n.comment_id = c.comment_id WHERE n.parent_id IS NOT NULL),
{naive_bayes_model()},{COMMENT_TEXTS},{class_scores("ct", "ct_terms")}
SELECT c.post_id, p.target, max(c.chain_length)::INT AS chain_length, count(*) AS n_scored,
       count(*) FILTER (WHERE p.prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE p.prediction = 1) / count(*) AS flagged_share
FROM chain c JOIN pred p ON p.key = c.comment_id
GROUP BY c.post_id, p.target
"""

DAILY_MODERATION_RUN = f"""
WITH {naive_bayes_model()},
v AS (SELECT comment_id, body, fetched_at, landed_at, feed, snapshot_date,
             CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on
      FROM comment_nodes WHERE kind = 'comment' AND body IS NOT NULL),
bodies AS (SELECT DISTINCT body AS key FROM v),
body_terms AS (
  SELECT key, term FROM (SELECT key, unnest({TOKENS.format(col="key")}) AS term FROM bodies)
  WHERE term NOT IN {STOP_LIST}),
{class_scores("bodies", "body_terms")},
days AS (SELECT landed_on, row_number() OVER (ORDER BY landed_on) AS i FROM (SELECT DISTINCT landed_on FROM v)),
st AS (SELECT d.i, v.comment_id, v.body FROM days d JOIN v ON v.landed_on <= d.landed_on
       QUALIFY row_number() OVER (PARTITION BY d.i, v.comment_id
         ORDER BY v.fetched_at DESC, v.landed_at DESC, v.feed DESC, v.snapshot_date DESC) = 1),
fl AS (SELECT i, comment_id, target, body, (prediction = 1 AND body NOT IN {GONE})::INT AS flag
       FROM st JOIN pred ON pred.key = st.body)
SELECT d.landed_on, a.target, count(*) FILTER (WHERE b.comment_id IS NULL) AS n_new,
       count(*) FILTER (WHERE b.body != a.body) AS n_changed,
       count(*) FILTER (WHERE a.flag = 1 AND coalesce(b.flag, 0) = 0) AS n_raised,
       count(*) FILTER (WHERE a.flag = 0 AND b.flag = 1) AS n_cleared, sum(a.flag)::BIGINT AS n_flagged
FROM fl a JOIN days d USING (i) LEFT JOIN fl b ON b.i = a.i - 1 AND b.comment_id = a.comment_id AND b.target = a.target
GROUP BY ALL
"""

LABELLING_SAMPLE = COMMENT_SCORES + f""",
el AS (SELECT sc.target, sc.comment_id, sc.post_id, ct.body, least(floor(sc.probability * 10), 9)::INT AS band,
              sc.probability
       FROM sc JOIN ct ON ct.key = sc.comment_id
       WHERE ct.body NOT IN {GONE} AND regexp_matches(ct.body, '[^\\s]'))
SELECT target, comment_id, post_id, body, band, probability, n / least(n, 50) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY target, band) AS n,
             row_number() OVER (PARTITION BY target, band ORDER BY md5('42:' || comment_id)) AS place FROM el)
WHERE place <= 50
"""

REPEAT_OFFENDERS = f"""
WITH {naive_bayes_model()},
lv AS (SELECT comment_id, body IN {GONE} AS gone FROM comment_nodes WHERE kind = 'comment'
       QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, landed_at DESC, feed DESC) = 1),
tx AS (SELECT comment_id AS key, post_id, created, body FROM comment_nodes
       WHERE kind = 'comment' AND body IS NOT NULL AND body NOT IN {GONE}
       QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, landed_at DESC, feed DESC) = 1),
tx_terms AS (
  SELECT key, term FROM (SELECT key, unnest({TOKENS.format(col="body")}) AS term FROM tx)
  WHERE term NOT IN {STOP_LIST}),
{class_scores("tx", "tx_terms")}
SELECT a.author, p.target, count(*) AS n_scored, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS flagged_share,
       count(DISTINCT tx.post_id) FILTER (WHERE prediction = 1) AS n_posts,
       count(*) FILTER (WHERE prediction = 1 AND lv.gone) AS n_gone,
       min(to_timestamp(tx.created)) FILTER (WHERE prediction = 1) AS first_flagged,
       max(to_timestamp(tx.created)) FILTER (WHERE prediction = 1) AS last_flagged
FROM pred p JOIN tx USING (key) JOIN lv ON lv.comment_id = p.key JOIN comment_authors a ON a.comment_id = p.key
WHERE a.author IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE prediction = 1) >= 2
"""

CLASSIFIER_DRIFT = f"""
WITH {naive_bayes_model()},
dt AS (SELECT comment_id AS key, body,
              CAST(date_trunc('week', to_timestamp(created) AT TIME ZONE 'UTC') AS DATE) AS week
       FROM comment_nodes WHERE kind = 'comment' AND body IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY comment_id
                                  ORDER BY fetched_at DESC, landed_at DESC, post_id DESC, body DESC) = 1),
held AS (SELECT 'held' || id AS key, tweet AS body FROM lab WHERE bucket >= 80),
both_texts AS (SELECT key, body FROM dt UNION ALL SELECT key, body FROM held),
all_terms AS (
  SELECT key, term FROM (SELECT key, unnest({TOKENS.format(col="body")}) AS term FROM both_texts)
  WHERE term NOT IN {STOP_LIST}),
{class_scores("both_texts", "all_terms")},
cov AS (SELECT dt.week, count(v.term) / count(*) AS share
        FROM all_terms t JOIN dt USING (key) LEFT JOIN vocab v ON v.term = t.term GROUP BY ALL)
SELECT dt.week, p.target, count(*) AS n_comments, avg(p.probability) AS mean_probability,
       any_value(cov.share) AS term_coverage,
       (SELECT avg(q.probability) FROM pred q JOIN held USING (key) WHERE q.target = p.target) AS heldout_probability,
       (SELECT count(v.term) / count(*) FROM all_terms t JOIN held USING (key) LEFT JOIN vocab v ON v.term = t.term)
         AS heldout_coverage
FROM pred p JOIN dt USING (key) LEFT JOIN cov ON cov.week IS NOT DISTINCT FROM dt.week
GROUP BY ALL
"""

REPOST_SPREAD = """
WITH rows_of_both AS (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM sharing_listings),
p AS (SELECT id, title, url, subreddit, created FROM rows_of_both
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, feed) = 1),
m AS (SELECT 'title' AS match_kind, trim(regexp_replace(lower(title), '\\s+', ' ', 'g')) AS match_value, * FROM p
      UNION ALL SELECT 'link', url, * FROM p),
near AS (SELECT a.match_kind, a.id, a.match_value, a.subreddit, a.created,
                count(DISTINCT b.subreddit) AS n_communities, min(b.created) AS earliest
         FROM m a JOIN m b ON a.match_kind = b.match_kind AND a.match_value = b.match_value
                          AND b.created BETWEEN a.created - 604800 AND a.created + 604800
         WHERE trim(a.match_value) != '' GROUP BY ALL)
SELECT match_kind, id, match_value, subreddit, to_timestamp(created) AS created_utc, n_communities,
       (created - earliest) / 3600 AS lag_hours,
       (SELECT min(listing_pos) FROM rows_of_both r WHERE r.id = near.id AND r.feed = near.subreddit) AS best_pos,
       (SELECT min(listing_pos) FROM rows_of_both r WHERE r.id = near.id AND r.feed = 'all') AS best_all_pos
FROM near WHERE n_communities >= 2
"""

ALL = {
    name.lower(): value for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and name not in {
        "STOP_LIST", "TOKENS", "PACIFIC", "GONE", "BUCKET", "CURRENT_LANDING", "LATEST_COMMENT",
        "FILE_NAME_PATTERN", "FEED_DAY_ALL", "THREAD_NODES", "THREAD_WALK", "LABELLED_SCORES",
        "LABELLED_PREDICTIONS", "COMMENT_TEXTS", "COMMENT_SCORES", "TREND_TEXTS",
        "PROPAGATION_TEXTS"}
}
