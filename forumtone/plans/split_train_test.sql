-- Each labelled row's half per head: 'train' when the first 32 bits of
-- MD5('split:' || head || ':' || id), as a fraction of 2^32, fall below 0.5.
WITH labelled AS (
    SELECT c.id
    FROM (SELECT DISTINCT id FROM comment_dump) c
    JOIN comment_labels l ON c.id = l.Input_id
),
heads AS (SELECT * FROM (VALUES ('pos'), ('neg')) AS h(head))
SELECT h.head, l.id,
       CASE WHEN CAST(('0x' || substr(md5('split:' || h.head || ':' || l.id), 1, 8)) AS BIGINT)
                 / 4294967296.0 < 0.5
            THEN 'train' ELSE 'test' END AS half
FROM labelled l, heads h
