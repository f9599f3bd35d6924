SELECT tag, owner_user_id AS id, score600 AS expert_score, score600 >= 100 AS is_expert
FROM answer_features JOIN expert_scores USING (tag, owner_user_id)
