-- Each label row with its two 0/1 targets.
SELECT Input_id, labeldjt,
       CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS pos_label,
       CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS neg_label
FROM comment_labels
