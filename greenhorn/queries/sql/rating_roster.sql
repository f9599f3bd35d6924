SELECT DISTINCT c.tag, c.user_id, e.creation_date::DATE + 120 AS judge_date,
       0::DOUBLE AS ts, 25::DOUBLE AS mu, 25 / 3 AS sigma
FROM contest_entrants c LEFT JOIN expert_scores e ON e.tag = c.tag AND e.owner_user_id = c.user_id
