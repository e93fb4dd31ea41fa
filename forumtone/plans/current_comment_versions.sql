-- One row per comment id: the latest fetch, ties broken by score, edited,
-- body, then the remaining columns in table order, greatest first, NULL lowest.
SELECT id, parent_id, link_id, forum, author, author_flair_text, body, score,
       controversiality, created_utc, edited, retrieved_on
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
