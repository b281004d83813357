-- Every exported line cut at the commas that an even number of quotes precedes.
WITH cut AS (
    SELECT *, [0] || [
        i FOR i IN range(1, len(line_text) + 1)
        IF line_text[i] = ',' AND len(regexp_replace(line_text[:i], '[^"]', '', 'g')) % 2 = 0
    ] || [len(line_text) + 1] AS cuts
    FROM trend_files
)
SELECT file_name, line_no, [
    regexp_replace(substr(line_text, cuts[i] + 1, cuts[i + 1] - cuts[i] - 1), '(?s)^"(.*)"$', '\1')
    FOR i IN range(1, len(cuts))
] AS fields
FROM cut
