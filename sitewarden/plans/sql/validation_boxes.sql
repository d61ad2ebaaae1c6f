-- The well-formed lines of the validation label files.
WITH lines AS (
    SELECT file_path, site_id, regexp_extract(file_path, '/labels/val/([^/]+)\.txt$', 1) AS image_id,
        unnest(split(file_text, chr(10))) AS line, generate_subscripts(split(file_text, chr(10)), 1) AS line_no
    FROM label_files
),
parsed AS (
    SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS fields,
        [
            try_cast(field AS DOUBLE) FOR field IN regexp_extract_all(line, '[^ \t\r]+')[2:]
            IF regexp_full_match(field, '(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ] AS box
    FROM lines
    WHERE image_id <> ''
)
SELECT file_path, line_no, site_id, image_id, try_cast(fields[1] AS INTEGER) AS class_id,
    box[1] AS cx, box[2] AS cy, box[3] AS w, box[4] AS h
FROM parsed
WHERE len(fields) = 5 AND regexp_full_match(fields[1], '\d{1,9}')
    AND len(box) = 4 AND list_max(box) <= 1 AND w > 0 AND h > 0
