-- uses: style_text_parts
SELECT * FROM style_text_parts p
WHERE EXISTS (FROM demand_lines l WHERE l.style_text IS NOT DISTINCT FROM p.style_text)
