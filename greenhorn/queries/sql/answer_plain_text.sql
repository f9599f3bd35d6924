-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are mapped first.
SELECT id,
       replace(body, 'İ', 'i' || chr(775))
           .regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
           .lower()
           .replace(chr(10), ' ')
           .regexp_replace('<br>|<hr>', ' ', 'g')
           .regexp_replace('<(kb|co|su|pr|a|bl).*?>.*?</(kb|co|su|pr|a|bl).*?>', ' ', 'gs')
           .regexp_replace('<[^><]+>', ' ', 'g')
           .regexp_replace('[,.!?:;"''()&]', ' ', 'g')
           .regexp_replace(' {2,}', ' ', 'g') AS plain_text
FROM posts_answers
