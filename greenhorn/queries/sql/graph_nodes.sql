SELECT tag, user_id, min(week) AS first_week,
       coalesce(sum(weight) FILTER (tar = user_id), 0)::BIGINT AS in_weight,
       coalesce(sum(weight) FILTER (src = user_id), 0)::BIGINT AS out_weight,
       count(DISTINCT src) FILTER (tar = user_id) AS in_degree,
       count(DISTINCT tar) FILTER (src = user_id) AS out_degree
FROM (SELECT *, unnest(list_distinct([src, tar])) AS user_id FROM contest_edges)
GROUP BY tag, user_id
