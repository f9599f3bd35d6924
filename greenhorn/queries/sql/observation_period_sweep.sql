WITH swept AS (
    SELECT *, unnest([30, 60, 90, 120])::BIGINT AS period_days FROM answer_activity WHERE weight = 1
), scored AS (
    SELECT *, (SELECT sum(sign) FROM cohort_votes v WHERE v.id = s.id AND vote_day <= period_days) AS net
    FROM swept s
    WHERE span <= period_days
)
SELECT period_days, tag, owner_user_id AS id, count(*) AS cnt_a, coalesce(sum(net), 0)::BIGINT AS sum_a_score,
       avg(cont_entropy) AS avg_a_entro, score600 AS expert_score
FROM scored JOIN expert_scores USING (tag, owner_user_id)
GROUP BY period_days, tag, owner_user_id, score600
HAVING cnt_a >= 3
