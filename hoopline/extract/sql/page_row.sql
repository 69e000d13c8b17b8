-- uses: logged_fetch
-- The table rows of every good fetch.
SELECT
    fetch_id,
    row_no,
    starts_with(found, '<tfoot') AS opens_footer,
    regexp_replace(found, '^<tfoot[^>]*>', '') AS markup
FROM (
    SELECT fetch_id, unnest(found) AS found, generate_subscripts(found, 1)::INTEGER AS row_no
    FROM (
        SELECT
            fetch_id,
            regexp_extract_all(body, '(?s)(<tfoot(\s[^>]*)?>\s*)?<tr(\s[^>]*)?>.*?</tr\s*>')
                AS found
        FROM logged_fetch
        WHERE good
    )
)
