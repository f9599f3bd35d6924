WITH spans AS (
    SELECT user_id, kind, date_sub('day', u.creation_date, p.creation_date) AS span
    FROM (
        SELECT owner_user_id AS user_id, creation_date, 'q' AS kind FROM posts_questions
        UNION ALL
        SELECT user_id, creation_date, 'c' FROM post_comments
    ) p JOIN site_users u ON u.id = p.user_id
    WHERE span BETWEEN 0 AND 120
)
SELECT user_id,
       count(*) FILTER (kind = 'q') AS cnt_q,
       coalesce(avg(span) FILTER (kind = 'q'), 0) AS sum_q_span,
       coalesce(max(span) FILTER (kind = 'q'), 0) AS max_q_span,
       count(*) FILTER (kind = 'c') AS cnt_c,
       coalesce(avg(span) FILTER (kind = 'c'), 0) AS sum_c_span,
       coalesce(max(span) FILTER (kind = 'c'), 0) AS max_c_span
FROM spans
GROUP BY user_id
