SELECT tag, owner_user_id, cnt_q, sum_q_span, max_q_span
FROM expert_scores JOIN early_talk ON user_id = owner_user_id
WHERE cnt_q > 0
