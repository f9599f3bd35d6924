SELECT tag, owner_user_id, sum(weight) AS cnt_t,
       sum(weight * score) AS sum_t_score, max(weight * score) AS max_t_score,
       sum(weight * span) AS sum_t_span, max(weight * span) AS max_t_span
FROM answer_activity
GROUP BY ALL
