WITH shared AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_users,
           count(*) FILTER (a.score600 >= 100 AND b.score600 >= 100) AS shared_experts
    FROM expert_scores a JOIN expert_scores b ON a.owner_user_id = b.owner_user_id AND a.tag < b.tag
    GROUP BY ALL
)
SELECT *, shared_experts / nullif((
    SELECT count(DISTINCT owner_user_id) FROM expert_scores WHERE score600 >= 100 AND tag IN (tag_a, tag_b)
), 0) AS jaccard
FROM shared
