SELECT id, a.span, coalesce(t.score120, 0) AS score, coalesce(t.acception, 0) AS acception
FROM cohort_answers a LEFT JOIN answer_vote_totals t USING (id)
WHERE a.span <= 120
