SELECT owner_user_id, tag, signup AS creation_date, sum(sign)::BIGINT AS score600
FROM cohort_votes JOIN (SELECT id AS parent_id, unnest(tags) AS tag FROM question_top_tags) USING (parent_id)
GROUP BY ALL
