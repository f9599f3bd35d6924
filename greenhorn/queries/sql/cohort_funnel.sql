SELECT t.tag,
       (SELECT count(DISTINCT owner_user_id)
        FROM cohort_answers a JOIN question_top_tags q ON q.id = a.parent_id
        WHERE list_contains(q.tags, t.tag)) AS answerers,
       (SELECT count(*) FROM expert_scores WHERE tag = t.tag) AS labelled,
       (SELECT count(*) FROM expert_scores WHERE tag = t.tag AND score600 >= 100) AS labelled_experts,
       (SELECT count(*) FROM expert_labels WHERE tag = t.tag) AS in_dataset,
       (SELECT count(*) FROM expert_labels WHERE tag = t.tag AND is_expert) AS dataset_experts,
       (SELECT count(*) FROM expert_labels WHERE tag = t.tag AND is_expert)
           / (SELECT nullif(count(*), 0) FROM expert_scores WHERE tag = t.tag AND score600 >= 100)
           AS expert_coverage
FROM top_tags t
