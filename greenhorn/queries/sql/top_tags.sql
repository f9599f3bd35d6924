SELECT tag_name AS tag, count AS catalogue_count, row_number() OVER (ORDER BY count DESC, tag_name) AS place
FROM site_tags
QUALIFY place <= 10
