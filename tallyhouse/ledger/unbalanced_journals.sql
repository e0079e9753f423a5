SELECT coalesce(journal_id, 'UNASSIGNED') AS journal_id, count(*) AS line_count,
    sum(debit_gbp) AS debits_gbp, sum(credit_gbp) AS credits_gbp,
    round(sum(debit_gbp - credit_gbp), 2) AS net_gbp, round(sum(debit_local - credit_local), 2) AS net_local
FROM clean_gl_journal_lines
GROUP BY 1
HAVING abs(net_gbp) > 0.01 OR abs(net_local) > 0.01
