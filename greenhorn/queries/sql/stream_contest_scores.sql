SELECT * FROM contest_scores
