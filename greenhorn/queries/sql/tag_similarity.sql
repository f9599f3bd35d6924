SELECT source, target, ((2000 * together + carriers) // (2 * carriers)) / 1000 AS weight
FROM tag_pair_counts
JOIN (SELECT tag AS source, count(*) AS carriers FROM question_tags GROUP BY tag) USING (source)
WHERE 5 * together > carriers
