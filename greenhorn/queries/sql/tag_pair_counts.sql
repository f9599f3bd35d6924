SELECT s.tag AS source, t.tag AS target, count(*) AS together, count(*) / c.count AS catalogue_ratio
FROM question_tags s
JOIN question_tags t USING (id)
JOIN site_tags c ON c.tag_name = s.tag AND c.count > 10000
JOIN top_tags top ON top.tag = t.tag AND top.catalogue_count > 10000
GROUP BY s.tag, t.tag, c.count
