-- Words of body lines split on single spaces, trailing empty pieces dropped; an empty line is one empty word.
WITH lines AS (SELECT unnest(string_split(body, chr(10))) AS line FROM mails WHERE body IS NOT NULL),
t AS (SELECT regexp_replace(line, ' +$', '') AS line, line = '' AS empty FROM lines)
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM t WHERE line <> '' OR empty) GROUP BY word
