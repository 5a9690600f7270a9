-- Most active non-bot sender per month, ties kept.
WITH c AS (
  SELECT CASE WHEN length(sent) >= 7 THEN substr(sent, 1, 7) END AS month, CASE WHEN ends_with(string_split(sender, '<')[-1], '>') THEN substr(string_split(sender, '<')[-1], 1, length(string_split(sender, '<')[-1]) - 1) ELSE string_split(sender, '<')[-1] END AS address, count(*) AS n FROM (SELECT DISTINCT * FROM mails)
  GROUP BY ALL
), k AS (
  SELECT * FROM c WHERE month IS NOT NULL AND address IS NOT NULL
    AND address NOT IN ('tracker-bot@issues.example.org', 'commits@scm.example.org', 'ci-robot@builds.example.org')
)
SELECT month, address, n FROM k WHERE n = (SELECT max(n) FROM k k2 WHERE k2.month = k.month)
