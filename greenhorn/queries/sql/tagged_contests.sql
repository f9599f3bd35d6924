SELECT * EXCLUDE (tags), unnest(tags) AS tag, floor((creation_date::DATE - DATE '2008-07-31') / 7)::BIGINT AS week
FROM question_contests
