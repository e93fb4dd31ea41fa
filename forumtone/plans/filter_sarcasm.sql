-- Dump rows whose body is present and holds no '/s' anywhere.
SELECT * FROM comment_dump
WHERE body IS NOT NULL AND NOT contains(body, '/s')
