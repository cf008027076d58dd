WITH moments AS (
    SELECT trim(split_part(error_text, ':', 1), ' ') AS error_kind, received_at, count(*) AS errors
    FROM provider_replies WHERE error_text IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, lag(received_at) OVER (PARTITION BY error_kind ORDER BY received_at) AS previous_at,
           received_at > previous_at + INTERVAL 60 SECOND AS opens
    FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY error_kind ORDER BY received_at) AS incident FROM marked)
SELECT error_kind, min(received_at) AS started_at, max(received_at) AS ended_at, sum(errors)::BIGINT AS errors
FROM numbered
GROUP BY error_kind, incident
