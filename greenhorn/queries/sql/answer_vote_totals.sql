SELECT id, span, signup, sum(sign)::BIGINT AS score600,
       coalesce(sum(sign) FILTER (vote_day <= 120), 0)::BIGINT AS score120,
       count(*) FILTER (is_accept) AS acception
FROM cohort_votes
GROUP BY ALL
