-- uses: current_page
SELECT
    url,
    ord,
    regexp_extract(anchor, '\shref=("[^"]*"|''[^'']*'')', 1)[2:-2] AS href,
    trim(regexp_replace(anchor, '<[^>]*>', '', 'g'), E' \t\r\n') AS text,
    regexp_replace(regexp_replace(href, '^/', ''), '\.html$', '') AS stem,
    left(string_split(href, '/')[-1], 3) AS code
FROM (
    SELECT url, unnest(found) AS anchor, generate_subscripts(found, 1)::INTEGER AS ord
    FROM (
        SELECT
            url,
            regexp_extract_all(body, '(?s)<a(\s[^>]*)?\shref=["''][^>]*>.*?</a\s*>') AS found
        FROM current_page
    )
)
