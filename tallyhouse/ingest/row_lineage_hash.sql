-- Each value is written as JSON separately, so that the array is certain to hold no white space.
SELECT journal_line_id,
    md5('[' || array_to_string([to_json(coalesce(trim(value, ' '), '<NULL>'))::text FOR value IN fields], ',') || ']')
        AS row_hash,
    count(*) AS copies
FROM (SELECT journal_line_id, [*COLUMNS(*)] AS fields FROM gl_journal_lines)
GROUP BY ALL
