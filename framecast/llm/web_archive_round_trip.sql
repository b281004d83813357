WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), regrouped AS (
    -- Five hexadecimal digits make four of base 32.
    SELECT *, [(('0x' || substr(hex_digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) % 32 FOR n IN range(32)] AS digits
    FROM hashed
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + digit, 1) FOR digit IN digits], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM regrouped
