SELECT response_id, requested_date::VARCHAR AS request_text FROM snapshot_responses
