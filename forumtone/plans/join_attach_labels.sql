-- Labelled comment rows joined to the labels a second time.
SELECT j.id, j.body, l2.labeldjt
FROM (
    SELECT c.*
    FROM comment_dump c
    JOIN comment_labels l ON c.id = l.Input_id
) j
JOIN comment_labels l2 ON j.id = l2.Input_id
