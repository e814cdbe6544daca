SELECT provider, request_key, kind, seq, fetched_at, sha256(body) AS body_sha256 FROM usable_responses WHERE is_current
