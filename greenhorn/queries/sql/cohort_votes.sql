SELECT a.*, v.sign, v.is_accept, date_sub('day', a.signup, v.voted) AS vote_day
FROM cohort_answers a JOIN signed_votes v ON v.post_id = a.id
WHERE vote_day BETWEEN 0 AND 600
