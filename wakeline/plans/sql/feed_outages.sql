-- uses: triaged_messages
WITH silences AS (
    SELECT received_at AS silent_from, lead(received_at) OVER (ORDER BY received_at) AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
    FROM triaged_messages
    WHERE outcome = 'published'
    QUALIFY seconds > 120
)
SELECT *,
    (SELECT count(*) FROM triaged_messages WHERE received_at > silent_from AND received_at < silent_until)
        AS other_messages
FROM silences
