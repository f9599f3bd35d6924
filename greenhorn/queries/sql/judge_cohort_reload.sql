SELECT tag, owner_user_id AS user_id, creation_date::DATE + 120 AS judge_date,
       CASE place WHEN 1 THEN DATE '2011-01-01' ELSE DATE '2010-12-02' END AS run_date
FROM expert_scores JOIN top_tags USING (tag)
WHERE place = 1 OR creation_date <= TIMESTAMP '2009-03-12'
