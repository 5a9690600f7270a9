-- Reply edges with weights divided by the source's outgoing total.
WITH dm AS (SELECT DISTINCT * FROM mails),
o AS (SELECT message_id, CASE WHEN ends_with(string_split(sender, '<')[-1], '>') THEN substr(string_split(sender, '<')[-1], 1, length(string_split(sender, '<')[-1]) - 1) ELSE string_split(sender, '<')[-1] END AS author FROM dm),
r AS (SELECT reply_to, CASE WHEN ends_with(string_split(sender, '<')[-1], '>') THEN substr(string_split(sender, '<')[-1], 1, length(string_split(sender, '<')[-1]) - 1) ELSE string_split(sender, '<')[-1] END AS replier FROM dm WHERE reply_to IS NOT NULL AND reply_to NOT IN ('null', '')),
graph AS (
  SELECT replier, author, count(*) AS n FROM r JOIN o ON r.reply_to = o.message_id
  WHERE replier NOT IN ('tracker-bot@issues.example.org', 'commits@scm.example.org')
    AND author NOT IN ('tracker-bot@issues.example.org', 'commits@scm.example.org')
  GROUP BY ALL
)
SELECT replier AS src, author AS dst, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY replier) AS weight FROM graph
