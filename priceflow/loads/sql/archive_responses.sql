select
    feed,
    sha256(body) as body_hash,
    strlen(body) as size_bytes,
    response_id, request_url, http_status,
    fetched_at as ingested_at,
    count(*) over (partition by feed, body) as deliveries
from source_responses
qualify row_number() over (partition by feed, body order by fetched_at, response_id) = 1
