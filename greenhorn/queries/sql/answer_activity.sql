SELECT r.tag, a.id, a.owner_user_id, s.score, s.acception, coalesce(c.entropy, 0) AS cont_entropy,
       coalesce(c.word_cnt, 1) AS cont_cnt, coalesce(c.body_len, 1) AS cont_len, s.span, r.weight
FROM cohort_answers a
JOIN answer_scores s ON s.id = a.id
JOIN related_questions r ON r.id = a.parent_id
JOIN expert_scores e ON e.tag = r.tag AND e.owner_user_id = a.owner_user_id
LEFT JOIN content_quality c ON c.id = a.id
