SELECT id, s.target AS tag, max(s.weight) AS weight
FROM posts_questions q
JOIN question_tags t USING (id)
JOIN tag_similarity s ON s.source = t.tag AND s.weight > 0.4
WHERE q.community_owned_date IS NULL AND (coalesce(q.answer_count, 0) <> 0 OR coalesce(q.comment_count, 0) <> 0)
GROUP BY id, s.target
