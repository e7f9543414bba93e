SELECT request_id, response_id, attempt, http_status, sha256(body) AS body_sha256
FROM api_responses
