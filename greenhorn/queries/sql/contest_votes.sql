SELECT a.id, a.parent_id, v.sign, v.voted
FROM posts_answers a
JOIN posts_questions q ON q.id = a.parent_id
JOIN signed_votes v ON v.post_id = a.id AND NOT v.is_accept
WHERE date_sub('day', q.creation_date, v.voted) BETWEEN 0 AND 120
