-- Label rows per stance value and how many reach a comment id.
WITH comment_ids AS (SELECT DISTINCT id FROM comment_dump)
SELECT l.labeldjt,
       count(*) AS label_rows,
       count(c.id) AS matched_rows,
       CASE WHEN l.labeldjt = 1 THEN 1 ELSE 0 END AS pos_target,
       CASE WHEN l.labeldjt = -1 THEN 1 ELSE 0 END AS neg_target
FROM comment_labels l
LEFT JOIN comment_ids c ON l.Input_id = c.id
GROUP BY l.labeldjt
