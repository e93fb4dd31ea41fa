-- The repeatable 5% sample: an id is kept when the first 32 bits of
-- MD5('sample:' || id), as a fraction of 2^32, fall below the fraction.
SELECT *
FROM comment_dump
WHERE CAST(('0x' || substr(md5('sample:' || id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.05
