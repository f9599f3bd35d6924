SELECT id, parent_id, sum(sign)::BIGINT AS score
FROM contest_votes
GROUP BY ALL
