-- Each current thread's reported count against its current comments.
WITH threads AS (
    SELECT id, num_comments
    FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST,
                            num_comments DESC NULLS LAST, forum DESC NULLS LAST,
                            author DESC NULLS LAST, title DESC NULLS LAST,
                            pinned DESC NULLS LAST, over_18 DESC NULLS LAST,
                            created_utc DESC NULLS LAST
               ) AS version_rank
        FROM thread_dump
    ) ranked
    WHERE version_rank = 1
),
comments AS (
    SELECT link_id
    FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST,
                            edited DESC NULLS LAST, body DESC NULLS LAST,
                            parent_id DESC NULLS LAST, link_id DESC NULLS LAST,
                            forum DESC NULLS LAST, author DESC NULLS LAST,
                            author_flair_text DESC NULLS LAST,
                            controversiality DESC NULLS LAST,
                            created_utc DESC NULLS LAST
               ) AS version_rank
        FROM comment_dump
    ) ranked
    WHERE version_rank = 1
)
SELECT t.id AS thread_id, t.num_comments AS reported, count(c.link_id) AS actual
FROM threads t
LEFT JOIN comments c ON c.link_id = 't3_' || t.id
GROUP BY t.id, t.num_comments
