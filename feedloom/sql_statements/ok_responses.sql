SELECT DISTINCT request_id, attempt, requested_at, body
FROM api_responses
WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
