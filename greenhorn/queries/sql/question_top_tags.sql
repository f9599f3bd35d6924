SELECT id, list(tag ORDER BY tag) AS tags
FROM question_tags JOIN top_tags USING (tag) JOIN posts_questions USING (id)
WHERE community_owned_date IS NULL
GROUP BY id
