-- Distinct mails per month and address.
SELECT CASE WHEN length(sent) >= 7 THEN substr(sent, 1, 7) END AS month, CASE WHEN ends_with(string_split(sender, '<')[-1], '>') THEN substr(string_split(sender, '<')[-1], 1, length(string_split(sender, '<')[-1]) - 1) ELSE string_split(sender, '<')[-1] END AS address, count(*) AS n FROM (SELECT DISTINCT * FROM mails) GROUP BY ALL
