-- One row per thread id: the latest fetch, ties broken by score,
-- num_comments, then the remaining columns in table order, greatest first,
-- NULL lowest.
SELECT id, forum, author, title, score, num_comments, pinned, over_18,
       created_utc, retrieved_on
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
