WITH verdicts (check_name, failed) AS (
    SELECT 'answer_without_question', NOT EXISTS (FROM posts_questions q WHERE q.id = a.parent_id)
    FROM posts_answers a
    UNION ALL
    SELECT 'answer_without_user', NOT EXISTS (FROM site_users u WHERE u.id = a.owner_user_id)
    FROM posts_answers a
    UNION ALL
    SELECT 'answer_before_signup',
           EXISTS (FROM site_users u WHERE u.id = a.owner_user_id AND a.creation_date < u.creation_date)
    FROM posts_answers a
    UNION ALL
    SELECT 'answer_before_question',
           EXISTS (FROM posts_questions q WHERE q.id = a.parent_id AND a.creation_date < q.creation_date)
    FROM posts_answers a
    UNION ALL
    SELECT 'question_without_user', NOT EXISTS (FROM site_users u WHERE u.id = q.owner_user_id)
    FROM posts_questions q
    UNION ALL
    SELECT 'question_bad_accept', q.accepted_answer_id IS NOT NULL
           AND NOT EXISTS (FROM posts_answers a WHERE a.id = q.accepted_answer_id AND a.parent_id = q.id)
    FROM posts_questions q
    UNION ALL
    SELECT 'question_stale_count',
           q.answer_count IS DISTINCT FROM (SELECT count(*) FROM posts_answers a WHERE a.parent_id = q.id)
    FROM posts_questions q
    UNION ALL
    SELECT 'comment_without_user', NOT EXISTS (FROM site_users u WHERE u.id = c.user_id)
    FROM post_comments c
    UNION ALL
    SELECT 'vote_without_post', post_id NOT IN (SELECT id FROM posts_questions UNION SELECT id FROM posts_answers)
    FROM post_votes
)
SELECT check_name, count(*) AS table_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts
GROUP BY check_name
