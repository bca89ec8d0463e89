-- What each page's record must hold, worked out from the pages alone.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
)
SELECT *,
       CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM payloads
