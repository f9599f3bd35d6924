WITH chosen AS (
    SELECT tag, coalesce(min(e.rank) FILTER (is_accepted), 0) AS accepted_rank
    FROM contest_entrants e JOIN question_contests USING (id)
    WHERE entries >= 2 AND accept_id IS NOT NULL
    GROUP BY tag, id
)
SELECT tag, accepted_rank, count(*) AS contests, contests / sum(contests) OVER (PARTITION BY tag) AS share
FROM chosen
GROUP BY tag, accepted_rank
