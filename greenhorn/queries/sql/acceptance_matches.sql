SELECT id, tag, week, accept_id AS winner_id, asker_id,
       EXISTS (FROM rating_roster r WHERE r.tag = c.tag AND r.user_id = c.asker_id) AS asker_rated
FROM tagged_contests c
WHERE list_contains(rank_id, accept_id) AND week BETWEEN 0 AND 52
