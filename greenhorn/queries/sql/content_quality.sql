SELECT id, sum(freq * log2(1 / freq)) AS entropy, sum(cnt)::BIGINT AS word_cnt, count(*) AS body_len
FROM answer_word_shares JOIN cohort_answers USING (id)
WHERE span <= 120
GROUP BY id
