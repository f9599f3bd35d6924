SELECT DISTINCT id, tag
FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM posts_questions)
WHERE tag <> ''
