WITH judged AS (
    SELECT q.id, coalesce(q.owner_user_id, 0) AS asker_id, a.owner_user_id AS author_id,
           CASE WHEN q.accepted_answer_id IS NULL THEN 'none'
                WHEN a.id IS NULL THEN 'missing'
                WHEN author_id IS NULL THEN 'no_author'
                WHEN author_id = asker_id THEN 'self'
                ELSE 'other' END AS outcome
    FROM posts_questions q LEFT JOIN posts_answers a ON a.id = q.accepted_answer_id
)
SELECT id, asker_id, CASE outcome WHEN 'other' THEN author_id END AS accept_id, outcome
FROM judged
