WITH scored AS (
    SELECT a.id, a.parent_id, a.owner_user_id, coalesce(s.score, 0) AS score, a.creation_date::DATE AS posted
    FROM posts_answers a
    JOIN site_users u ON u.id = a.owner_user_id AND u.creation_date <= a.creation_date
    LEFT JOIN contest_scores s ON s.id = a.id
    WHERE a.creation_date <= TIMESTAMP '2009-08-09'
)
SELECT * EXCLUDE (posted), dense_rank() OVER (PARTITION BY parent_id ORDER BY score DESC, posted) AS rank
FROM scored
