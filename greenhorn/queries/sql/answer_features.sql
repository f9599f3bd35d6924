SELECT tag, owner_user_id, count(*) AS cnt_a,
       avg(score) AS avg_a_score, max(score) AS max_a_score,
       sum(score)::BIGINT AS sum_a_score, quantile_disc(score, 0.5) AS med_a_score,
       avg(span) AS avg_a_span, max(span) AS max_a_span,
       sum(span)::BIGINT AS sum_a_span, quantile_disc(span, 0.5) AS med_a_span,
       avg(cont_entropy) AS avg_a_entro, max(cont_entropy) AS max_a_entro,
       sum(cont_entropy) AS sum_a_entro, quantile_disc(cont_entropy, 0.5) AS med_a_entro,
       avg(cont_cnt) AS avg_a_cnt, max(cont_cnt) AS max_a_cnt,
       sum(cont_cnt)::BIGINT AS sum_a_cnt, quantile_disc(cont_cnt, 0.5) AS med_a_cnt,
       avg(cont_len) AS avg_a_len, max(cont_len) AS max_a_len,
       sum(cont_len)::BIGINT AS sum_a_len, quantile_disc(cont_len, 0.5) AS med_a_len
FROM answer_activity
WHERE weight = 1
GROUP BY tag, owner_user_id
HAVING cnt_a >= 3
