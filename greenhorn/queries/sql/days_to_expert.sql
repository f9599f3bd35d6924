WITH running AS (
    SELECT tag, owner_user_id AS user_id, vote_day,
           sum(sign) OVER (PARTITION BY tag, owner_user_id ORDER BY vote_day)::BIGINT AS total
    FROM cohort_votes JOIN (SELECT id AS parent_id, unnest(tags) AS tag FROM question_top_tags) USING (parent_id)
)
SELECT tag, user_id, min(vote_day) FILTER (total >= 100) AS first_day, max(total) AS peak_score,
       arg_max(total, vote_day) AS score600, first_day <= 120 AS within_period
FROM running
GROUP BY tag, user_id
HAVING max(total) >= 100
