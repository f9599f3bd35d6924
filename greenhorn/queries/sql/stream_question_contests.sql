SELECT * FROM question_contests
