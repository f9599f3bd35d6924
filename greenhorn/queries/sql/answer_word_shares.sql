SELECT id, word, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY id) AS freq
FROM (SELECT id, unnest(string_split(plain_text, ' ')) AS word FROM answer_plain_text)
WHERE regexp_full_match(word, '[a-z]+')
GROUP BY id, word
