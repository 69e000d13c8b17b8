-- uses: current_page
-- The body is split at closing link tags, so a piece ends with a link and the next one follows it.
SELECT
    site,
    team,
    season,
    [
        contains(split_part(pieces[i + 1], E'\n', 2), 'Eastern')::INTEGER
        FOR i IN range(1, len(pieces))
        IF regexp_matches(pieces[i], '<a(\s[^>]*)?\shref=["'']/leagues/')
            AND regexp_matches(pieces[i + 1], '^ *\r?\n')
    ][1] AS is_eastern
FROM (SELECT *, regexp_split_to_array(body, '</a\s*>') AS pieces FROM current_page)
WHERE kind = 'roster'
