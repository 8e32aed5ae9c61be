-- Requested hexadecimal cell ids as 64-bit integers; NULL for text that is not an id.
WITH trimmed AS (
    SELECT *, lower(trim(h3_hex, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS t
    FROM score_requests
), bare AS (
    SELECT *, CASE WHEN starts_with(t, '0x') THEN substr(t, 3) ELSE t END AS body FROM trimmed
), digits AS (
    SELECT *, coalesce(nullif(ltrim(body, '0'), ''), CASE WHEN body <> '' THEN '0' END) AS significant
    FROM bare
)
SELECT request_id, position, h3_hex,
       CASE WHEN regexp_full_match(body, '[0-9a-f]{1,16}')
             AND (length(significant) < 16 OR (length(significant) = 16 AND significant < '8'))
            THEN TRY_CAST(('0x' || significant) AS UBIGINT)::BIGINT END AS h3_index
FROM digits
