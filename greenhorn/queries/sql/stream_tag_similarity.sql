SELECT * FROM tag_similarity
