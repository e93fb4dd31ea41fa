-- Label ids whose non-NULL stance values disagree.
SELECT Input_id,
       count(*) AS label_rows,
       count(DISTINCT labeldjt) AS distinct_values,
       count(DISTINCT annotator) AS annotators,
       list_sort(list(DISTINCT labeldjt) FILTER (WHERE labeldjt IS NOT NULL)) AS "values"
FROM comment_labels
GROUP BY Input_id
HAVING count(DISTINCT labeldjt) > 1
