SELECT
    kind, fetch_id, run_id, url, status,
    fetched_at::DATE AS fetch_date,
    CASE WHEN status < 400 THEN 'ok' WHEN status >= 400 THEN 'http_error' ELSE 'no_response' END AS outcome,
    length(html) AS html_chars,
    md5(html) AS html_md5
FROM (SELECT 'listing' AS kind, * EXCLUDE (page_no) FROM listing_pages UNION SELECT 'detail', * FROM detail_pages)
