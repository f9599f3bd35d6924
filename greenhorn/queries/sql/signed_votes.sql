SELECT post_id, creation_date AS voted, vote_type_id = 1 AS is_accept,
       CASE vote_type_id WHEN 2 THEN 1 WHEN 3 THEN -1 ELSE 0 END AS sign
FROM post_votes
WHERE vote_type_id IN (1, 2, 3)
