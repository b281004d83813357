-- uses: color_classes, style_descriptor_split
SELECT * FROM color_classes WHERE color_text IN (SELECT color_text FROM style_descriptor_split)
