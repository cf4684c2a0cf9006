SELECT request_id, sent_at, try_cast(request_json AS JSON) AS document FROM journey_requests
