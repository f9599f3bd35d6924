SELECT * FROM content_quality
