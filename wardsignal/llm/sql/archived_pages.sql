WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), stored AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to,
       true AS is_intact
FROM stored
