SELECT owner_user_id, tag, score600, score600 >= 100 AS is_expert
FROM expert_scores
