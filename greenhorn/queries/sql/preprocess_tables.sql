WITH totals (table_name, row_count, total) AS (
    SELECT 'answer_scores', count(*), sum(score) FROM answer_scores
    UNION ALL SELECT 'expert_scores', count(*), sum(score600) FROM expert_scores
    UNION ALL SELECT 'content_quality', count(*), sum(word_cnt) FROM content_quality
    UNION ALL SELECT 'tag_similarity', count(*), sum(round(weight * 1000)::BIGINT) FROM tag_similarity
    UNION ALL SELECT 'question_contests', count(*), sum(len(rank_id)) FROM question_contests
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS check_total
FROM totals
