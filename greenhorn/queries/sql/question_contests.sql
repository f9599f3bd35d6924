SELECT id, q.creation_date, t.tags, r.rank_id, r.rank, asker_id, accept_id
FROM posts_questions q
JOIN question_top_tags t USING (id)
JOIN accepted_answerers USING (id)
JOIN (
    SELECT parent_id AS id, list(owner_user_id ORDER BY a.rank, a.id) AS rank_id, list_sort(list(a.rank)) AS rank
    FROM answer_ranks a
    GROUP BY parent_id
) r USING (id)
WHERE q.answer_count > 0 AND q.creation_date <= TIMESTAMP '2009-08-09'
