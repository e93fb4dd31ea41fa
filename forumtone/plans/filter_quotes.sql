-- Dump rows whose body is present and does not open with '&gt'.
SELECT * FROM comment_dump
WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')
