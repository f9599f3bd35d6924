SELECT tag, owner_user_id, cnt_c, sum_c_span, max_c_span
FROM expert_scores JOIN early_talk ON user_id = owner_user_id
WHERE cnt_c > 0
