SELECT request_id,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       max(last_status) AS final_status,
       bool_or(status = 200 AND body IS NOT NULL AND json_valid(body)) AS published,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM (
  SELECT *, first_value(status) OVER (PARTITION BY request_id ORDER BY attempt DESC) AS last_status
  FROM api_responses
) AS r
GROUP BY request_id
