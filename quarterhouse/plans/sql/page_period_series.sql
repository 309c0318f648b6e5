SELECT fetch_id, ['annuals', 'quarterly'][table_idx + 1] AS frequency, pos, date_label, value_text,
       period,
       CASE WHEN regexp_full_match(replace(value_text, ',', ''), '-?[0-9]{1,15}(\.[0-9]+)?')
            THEN replace(value_text, ',', '')::DECIMAL(28, 6) END AS shares
FROM page_pairs
LEFT JOIN month_labels ON month_label = lower(date_label)
WHERE table_idx < 2
