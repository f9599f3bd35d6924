SELECT tag, src, tar, week AS from_week, lead(week, 1, 53) OVER history - 1 AS to_week,
       (sum(weight) OVER history)::BIGINT AS weight
FROM contest_edges
WINDOW history AS (PARTITION BY tag, src, tar ORDER BY week)
