SELECT * FROM early_talk
