SELECT a.id, a.parent_id, a.owner_user_id, u.creation_date AS signup,
       date_sub('day', u.creation_date, a.creation_date) AS span
FROM posts_answers a JOIN site_users u ON u.id = a.owner_user_id
WHERE a.community_owned_date IS NULL AND signup <= TIMESTAMP '2009-04-11' AND span BETWEEN 0 AND 600
