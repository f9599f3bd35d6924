SELECT tag, catalogue_count, coalesce(carriers, 0) AS question_count,
       CASE WHEN catalogue_count > 0 THEN question_count / catalogue_count END AS self_weight,
       CASE WHEN catalogue_count IS NULL THEN 'unlisted'
            WHEN catalogue_count = question_count THEN 'current'
            WHEN question_count = 0 THEN 'unused'
            ELSE 'differs' END AS status
FROM (SELECT tag_name AS tag, count AS catalogue_count FROM site_tags)
FULL JOIN (SELECT tag, count(*) AS carriers FROM question_tags GROUP BY tag) USING (tag)
