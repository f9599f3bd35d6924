SELECT tag, owner_user_id AS id, score600 AS expert_score, cnt_a, COLUMNS('_a_(score|span)$'),
       cnt_t, COLUMNS('_t_(score|span)$'), COLUMNS('_a_(entro|cnt|len)$'),
       cnt_q, sum_q_span, max_q_span, cnt_c, sum_c_span, max_c_span
FROM answer_features
JOIN expert_scores USING (tag, owner_user_id)
JOIN related_tag_features USING (tag, owner_user_id)
LEFT JOIN question_features USING (tag, owner_user_id)
LEFT JOIN comment_features USING (tag, owner_user_id)
