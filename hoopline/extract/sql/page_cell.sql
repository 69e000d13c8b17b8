-- uses: page_row
-- Each row's first cell of a name, with its first link and its text read in every number form.
SELECT
    fetch_id,
    row_no,
    cell,
    regexp_extract(element, '(?s)^<[^>]*>(.*)</', 1) AS content,
    regexp_extract(element, '^<[^>]*\scsk=("[^"]*"|''[^'']*'')', 1)[2:-2] AS csk,
    trim(regexp_replace(content, '<[^>]*>', '', 'g'), E' \t\r\n') AS text,
    nullif(regexp_extract(content, '(?s)<a(\s[^>]*)?\shref=["''][^>]*>.*?</a\s*>'), '') AS anchor,
    regexp_extract(anchor, '\shref=("[^"]*"|''[^'']*'')', 1)[2:-2] AS href,
    nullif(regexp_extract(anchor, '^<[^>]*\stitle=("[^"]*"|''[^'']*'')', 1), '')[2:-2] AS title,
    trim(regexp_replace(anchor, '<[^>]*>', '', 'g'), E' \t\r\n') AS link_text,
    CASE WHEN text SIMILAR TO '[0-9]{1,18}' THEN text::BIGINT END AS as_integer,
    CASE WHEN text SIMILAR TO '[0-9]+\.?[0-9]*|\.[0-9]+' THEN text::DOUBLE END AS as_decimal,
    CASE WHEN text SIMILAR TO '[0-9]{1,2}-[0-9]{1,2}' THEN text END AS as_height,
    CASE
        WHEN translate(text, '$,', '') SIMILAR TO '[0-9]{1,18}'
            THEN translate(text, '$,', '')::BIGINT
    END AS as_money
FROM (
    SELECT *, regexp_extract(element, '\sdata-stat=("[^"]*"|''[^'']*'')', 1)[2:-2] AS cell
    FROM (
        SELECT fetch_id, row_no, unnest(found) AS element, generate_subscripts(found, 1) AS cell_no
        FROM (
            SELECT *, regexp_extract_all(markup, '(?s)<td\s.*?</td\s*>|<th\s.*?</th\s*>') AS found
            FROM page_row
        )
    )
    WHERE regexp_matches(element, '^<[^>]*\sdata-stat=["'']')
    QUALIFY row_number() OVER (PARTITION BY fetch_id, row_no, cell ORDER BY cell_no) = 1
)
