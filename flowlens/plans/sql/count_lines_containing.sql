-- Body lines containing 'a' and 'b'.
WITH lines AS (SELECT unnest(string_split(body, chr(10))) AS line FROM mails WHERE body IS NOT NULL)
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n FROM lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM lines
