WITH lines AS (
    SELECT *, bool_or(is_reversal) OVER (PARTITION BY journal_id) AS undoes,
        CASE WHEN undoes THEN credit_gbp - debit_gbp ELSE debit_gbp - credit_gbp END AS net
    FROM clean_gl_journal_lines WHERE journal_id IS NOT NULL
), journals AS (
    SELECT journal_id, undoes, coalesce(min(source_document_id), 'UNASSIGNED') AS document_id,
        min(journal_date) AS journal_date, min(posting_period) AS posting_period, count(*) AS line_count,
        sum(greatest(net, 0)) AS amount_gbp, list_sort(list([account_code, currency, net::varchar])) AS contents
    FROM lines GROUP BY journal_id, undoes
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY journal_date NULLS LAST, undoes, journal_id) AS place FROM journals
), looking_back AS (
    SELECT reversal.journal_id, earlier.place,
        sum(if(earlier.undoes, -1, 1)) OVER (PARTITION BY reversal.journal_id ORDER BY earlier.place DESC) AS standing
    FROM numbered reversal JOIN numbered earlier USING (document_id, contents)
    WHERE reversal.undoes AND earlier.place < reversal.place
), chosen AS (
    SELECT journal_id, max(place) AS original_place FROM looking_back WHERE standing = 1 GROUP BY journal_id
)
SELECT reversal.journal_id, reversal.document_id, reversal.journal_date, reversal.posting_period, reversal.line_count,
    reversal.amount_gbp, original.journal_id AS original_journal_id, original.posting_period AS original_period,
    reversal.journal_date - original.journal_date AS days_standing,
    CASE WHEN original.journal_id IS NULL THEN 'No Original'
        WHEN reversal.posting_period = original.posting_period THEN 'Same Period'
        WHEN reversal.posting_period <> original.posting_period THEN 'Other Period' ELSE 'Period Unknown'
    END AS status
FROM numbered reversal
LEFT JOIN chosen USING (journal_id)
LEFT JOIN numbered original ON original.place = original_place
WHERE reversal.undoes
