-- Per UTC date of current comments: all comments, those with a label row,
-- and the label rows they carry.
WITH current_comments AS (
    SELECT id, created_utc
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
),
per_id AS (
    SELECT Input_id, count(*) AS label_rows
    FROM comment_labels
    GROUP BY Input_id
)
SELECT CAST(to_timestamp(c.created_utc) AT TIME ZONE 'UTC' AS DATE) AS date,
       count(*) AS comments,
       count(p.label_rows) AS labelled,
       coalesce(sum(p.label_rows), 0)::BIGINT AS label_rows
FROM current_comments c
LEFT JOIN per_id p ON c.id = p.Input_id
GROUP BY 1
