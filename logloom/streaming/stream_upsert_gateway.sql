SELECT * FROM upsert_gateway_requests
