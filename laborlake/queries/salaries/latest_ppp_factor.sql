WITH series AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[1][*]') AS items FROM ppp_responses
),
records AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM series)
SELECT
    country_code,
    TRY_CAST(json_extract_string(item, '$.date') AS INTEGER) AS ppp_year,
    TRY_CAST(json_extract(item, '$.value') AS DOUBLE) AS ppp_value,
    response_id,
    ppp_value * 0.7 AS factor
FROM records
WHERE json_type(item, '$.date') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(item, '$.date'), '[0-9]{4}')
    AND json_type(item, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (
    PARTITION BY country_code ORDER BY ppp_year DESC, fetched_at DESC, response_id DESC, place
) = 1
