WITH compared AS (
    SELECT a.archive_id, a.feed_id, a.published_at,
        min(newer.published_at) AS replaced_at,
        bool_or(newer.received_at < a.received_at) AS overtaken
    FROM feed_archives a
    LEFT JOIN feed_archives newer ON newer.feed_id = a.feed_id
        AND (newer.published_at, newer.archive_id) > (a.published_at, a.archive_id)
    GROUP BY ALL
)
SELECT feed_id,
    count(*) AS archives,
    count(*) FILTER (overtaken) AS overtaken_archives,
    max(replaced_at::DATE - published_at::DATE)::INTEGER AS longest_gap_days,
    max(published_at) AS last_published_at,
    min(age)::INTEGER AS age_days,
    min(age) > 7 AS overdue
FROM (
    SELECT *, (SELECT max(received_at)::DATE FROM feed_archives) - published_at::DATE AS age
    FROM compared)
GROUP BY feed_id
