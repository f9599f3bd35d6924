WITH calendar AS (
    SELECT tag, week, DATE '2008-07-31' + 7 * week::INT AS week_start, week_start + 6 AS week_end
    FROM (SELECT tag, unnest(range(53)) AS week FROM top_tags)
)
SELECT tag, week, week_start, week_end, count(id) AS contests,
       coalesce(sum(len(rank_id)), 0)::BIGINT AS entries, count(accept_id) AS accepted,
       (SELECT count(*) FROM expert_scores e
        WHERE e.tag = c.tag AND e.creation_date::DATE + 120 BETWEEN week_start AND week_end) AS users_judged
FROM calendar c LEFT JOIN tagged_contests USING (tag, week)
GROUP BY c.tag, c.week, week_start, week_end
