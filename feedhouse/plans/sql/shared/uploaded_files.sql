-- The small files in turn order, and their records.
marked AS (
    SELECT upload_id AS file_id, file_name, arrived_at, content, try(decode(content)) AS text,
           row_number() OVER (ORDER BY arrived_at, upload_id) AS turn,
           CASE dialect WHEN 'pipe' THEN ['|', '~', '%'] WHEN 'tab' THEN [chr(9), chr(30), ';']
                        ELSE [chr(1), chr(2), '#'] END AS marks
    FROM upload_files
),
files AS (
    SELECT *, marks[1] AS sep, marks[3] AS mark, text IS NOT NULL AS is_utf8,
           string_split_regex(text, marks[2] || '(\r?\n)?') AS pieces
    FROM marked
),
records AS (
    SELECT file_id, record_id, record_text
    FROM (SELECT file_id, generate_subscripts(pieces, 1) AS record_id,
                 unnest(pieces) AS record_text, len(pieces) AS last_id
          FROM files)
    WHERE record_id < last_id OR record_text != ''
),
-- include: parsed_files
