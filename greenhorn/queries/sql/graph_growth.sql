WITH graphs AS (
    SELECT c.tag, c.week, e.src, e.tar, sum(e.weight) AS weight
    FROM (SELECT tag, unnest(range(53)) AS week FROM (SELECT DISTINCT tag FROM contest_edges)) c
    LEFT JOIN contest_edges e ON e.tag = c.tag AND e.week <= c.week
    GROUP BY ALL
)
SELECT tag, week, list_unique(list(src) || list(tar))::BIGINT AS nodes, count(src) AS edges,
       count(*) FILTER (src = tar) AS self_loops, coalesce(sum(weight), 0)::BIGINT AS total_weight,
       nodes - count(DISTINCT src) AS sinks
FROM graphs
GROUP BY tag, week
