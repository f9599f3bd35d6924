SELECT tag, src, tar, sum(weight)::BIGINT AS weight, min(week) AS first_week, max(week) AS last_week
FROM contest_edges
GROUP BY ALL
