-- uses: current_page
SELECT url, body, coalesce(ends_with(body, '</body>'), false) AS complete
FROM current_page
