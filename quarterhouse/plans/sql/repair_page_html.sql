WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM repair_rules WHERE old_text <> ''
),
repairs AS (
    SELECT fetch_id, 0::BIGINT AS step, 0::BIGINT AS replacements, html
    FROM ticker_pages
    WHERE http_status = 200 AND html IS NOT NULL
    UNION ALL
    SELECT fetch_id, rules.step,
           replacements + CASE WHEN first_only THEN contains(html, old_text)::INTEGER
                               ELSE len(string_split(html, old_text)) - 1 END,
           CASE WHEN first_only AND contains(html, old_text)
                THEN substr(html, 1, instr(html, old_text) - 1) || new_text
                     || substr(html, instr(html, old_text) + length(old_text))
                ELSE replace(html, old_text, new_text) END
    FROM repairs
    JOIN rules ON rules.step = repairs.step + 1
)
SELECT fetch_id, replacements, html AS repaired_html
FROM repairs
WHERE step = (SELECT count(*) FROM rules)
