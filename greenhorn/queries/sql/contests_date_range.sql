SELECT id, tag, creation_date::DATE AS question_date, rank_id, rank, asker_id, accept_id
FROM tagged_contests
WHERE question_date BETWEEN DATE '2009-01-01' AND DATE '2009-03-31'
