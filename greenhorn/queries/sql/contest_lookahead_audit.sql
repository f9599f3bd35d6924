WITH entered AS (
    SELECT c.tag, c.week, a.id, a.creation_date, DATE '2008-07-31' + 7 * c.week::INT + 6 AS week_end
    FROM tagged_contests c JOIN answer_ranks r ON r.parent_id = c.id JOIN posts_answers a ON a.id = r.id
    WHERE c.week BETWEEN 0 AND 52
)
SELECT tag, week, count(DISTINCT id) AS entries,
       count(DISTINCT id) FILTER (creation_date::DATE > week_end) AS later_entries,
       count(voted) AS votes, count(*) FILTER (voted::DATE > week_end) AS later_votes,
       later_votes / nullif(votes, 0) AS later_vote_share
FROM entered LEFT JOIN contest_votes USING (id)
GROUP BY tag, week
