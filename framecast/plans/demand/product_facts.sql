-- uses: style_text_parts, color_classes
-- The attributes of every product in the inputs. Join on `product`, in which null counts as a value.
WITH products AS (
    SELECT brand_line, material_no, style_text FROM demand_lines
    UNION SELECT cells[2], cells[3], cells[6] FROM demand_report
    UNION SELECT brand_line, material_no, style_text FROM issued_forecasts
)
SELECT to_json([brand_line, material_no, p.style_text]) AS product,
       CASE WHEN s.frame_size IN ('', '5') THEN 'Unknown' ELSE s.frame_size END AS frame_size,
       color_text,
       coalesce(nullif(c.color_base, 'other'), 'Unknown') AS color_base,
       coalesce(c.color_finish, 'Unknown') AS color_finish,
       is_multicolor,
       CASE WHEN brand_line LIKE '%OPTICAL%' THEN 'Optical' ELSE 'Sun' END AS segment,
       CASE WHEN brand_line LIKE '%ONDRIX BAY%' THEN 'Ondrix Bay'
            WHEN brand_line LIKE '%LUMBREZZA%' THEN 'Lumbrezza'
            WHEN brand_line LIKE '%VELQUOR%' THEN 'Velquor' END AS brand_name,
       CASE WHEN brand_name IS NULL THEN 'Other' WHEN brand_name = 'Velquor' THEN 'Sport' ELSE 'Premium' END
           AS brand_tier,
       concat_ws('_', coalesce(brand_name, 'UnknownBrand'), coalesce(nullif(c.color_base, 'other'), 'Unknown'),
                 coalesce(material_no, 'UnknownMaterial')) AS lookalike_id
FROM products p
JOIN style_text_parts s ON s.style_text IS NOT DISTINCT FROM p.style_text
JOIN color_classes c USING (color_text)
