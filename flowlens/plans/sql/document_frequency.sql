-- Distinct mails containing each relevant word.
WITH dm AS (SELECT DISTINCT * FROM mails),
words AS (SELECT message_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(body, '')), '[ \t\n\x0B\f\r]'), lambda t: regexp_full_match(t, '[a-z]+') AND NOT list_contains(['the','i','a','an','at','are','am','for','and','or','is','there','it','this','that','on','was','by','of','to','in','message','not','be','with','you','have','as','can'], t))) AS word FROM dm) SELECT word, count(DISTINCT message_id) AS df FROM words GROUP BY word
