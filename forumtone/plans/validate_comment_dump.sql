-- Dump rows breaking each input rule; every rule listed.
WITH per_id AS (SELECT id, count(*) AS n FROM comment_dump GROUP BY id),
thread_ids AS (SELECT DISTINCT id FROM thread_dump)
SELECT 'null_body' AS rule, count(*) FILTER (WHERE body IS NULL) AS "rows" FROM comment_dump
UNION ALL
SELECT 'deleted_body', count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) FROM comment_dump
UNION ALL
SELECT 'empty_body', count(*) FILTER (WHERE body = '') FROM comment_dump
UNION ALL
SELECT 'null_link', count(*) FILTER (WHERE link_id IS NULL) FROM comment_dump
UNION ALL
SELECT 'link_not_six',
       count(*) FILTER (WHERE link_id IS NOT NULL
                        AND NOT (starts_with(link_id, 't3_') AND length(link_id) = 9))
FROM comment_dump
UNION ALL
SELECT 'orphan_link', count(*)
FROM comment_dump c
WHERE starts_with(c.link_id, 't3_') AND length(c.link_id) = 9
  AND NOT EXISTS (SELECT 1 FROM thread_ids t WHERE t.id = substr(c.link_id, 4, 6))
UNION ALL
SELECT 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM per_id
UNION ALL
SELECT 'late', count(*) FILTER (WHERE created_utc < 1709251200) FROM comment_dump
UNION ALL
SELECT 'null_score', count(*) FILTER (WHERE score IS NULL) FROM comment_dump
