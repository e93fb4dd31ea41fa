-- Comment rows that carry a label, once per matching label row.
SELECT c.*
FROM comment_dump c
JOIN comment_labels l ON c.id = l.Input_id
