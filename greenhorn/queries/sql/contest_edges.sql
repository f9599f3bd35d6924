SELECT a.tag, a.week, a.user_id AS src, b.user_id AS tar, count(*) AS weight
FROM contest_entrants a JOIN contest_entrants b ON a.id = b.id AND a.tag = b.tag AND b.rank < a.rank
WHERE a.week BETWEEN 0 AND 52
GROUP BY ALL
