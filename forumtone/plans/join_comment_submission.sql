-- Comments joined to the thread named by the last six characters of link_id.
SELECT c.id, c.link_id, c.score AS comment_score, t.title, t.pinned,
       t.score AS story_score
FROM comment_dump c
JOIN thread_dump t
  ON right(c.link_id, 6) = t.id AND length(t.id) = 6
