-- From files and records: headers, the columns they declare, rows, cells and keys.
headers AS (
    SELECT files.*, coalesce(texts, []) AS head, ids[4] AS header_end,
           split(trim(head[1], mark), sep) AS column_names,
           split(split_part(head[2], ':', 2), sep) AS key_columns,
           split(split_part(head[3], ':', 2), sep) AS declared_types,
           upper(split_part(head[4], ':', 2)) AS export_mode
    FROM files LEFT JOIN (
        SELECT file_id, arg_min(record_text, record_id, 4) AS texts, min(record_id, 4) AS ids
        FROM records GROUP BY 1) USING (file_id)
),
declarations AS (
    SELECT
        file_id, ordinal, column_names[ordinal] AS column_name, t AS declared_type,
        list_position(key_columns, column_name) AS key_position,
        regexp_extract_all(t, '\d+')[1]::DOUBLE AS size,
        coalesce(regexp_extract_all(t, '\d+')[2]::INT, 0) AS places,
        CASE
            WHEN t SIMILAR TO 'TINYINT|SMALLINT|FLOAT|BOOLEAN|DATE|TIMESTAMP' THEN lower(t)
            WHEN t SIMILAR TO 'INT|INTEGER|Integer|MEDIUMINT' THEN 'int'
            WHEN t SIMILAR TO 'BIGINT|BigInteger' THEN 'bigint'
            WHEN t SIMILAR TO 'REAL|DOUBLE' THEN 'double'
            WHEN t SIMILAR TO 'DATETIME|DateTime' THEN 'timestamp_ntz'
            WHEN t SIMILAR TO '(N?(VAR)?CHAR|String)(\(\d+\))?' THEN 'string'
            WHEN t SIMILAR TO '(MEDIUM|LONG)?TEXT|JSON|TIME' THEN 'string'
            WHEN t SIMILAR TO '(BLOB|(VAR)?BINARY)(\(\d+\))?' THEN 'binary'
            WHEN t SIMILAR TO '(DECIMAL|NUMERIC)(\(\d+(,\d+)?\))?'
                 AND coalesce(size, 10) BETWEEN greatest(1, places) AND 38
            THEN printf('decimal(%.0f,%d)', coalesce(size, 10), places)
        END AS spark_type
    FROM (SELECT *, generate_subscripts(declared_types, 1)::INT AS ordinal,
                 unnest(declared_types) AS t FROM headers)
),
audited AS (
    SELECT
        *,
        head[2] SIMILAR TO '(?i)[^:]*primaryKey[^:]*:[^:]*'
        AND head[3] SIMILAR TO '(?i)[^:]*dbTypes[^:]*:[^:]*'
        AND head[4] SIMILAR TO '(?i)[^:]*exportMode[^:]*:[^:]*' AS labelled,
        len(column_names) AS width,
        if(is_utf8, concat_ws(',',
            if(len(head) = 4 AND NOT labelled, 'bad_label', NULL),
            if(file_name SIMILAR TO '[A-Za-z]\w*', NULL, 'bad_table_name'),
            if(labelled AND list_unique([lower(c) FOR c IN column_names]) < width,
               'duplicate_column', NULL),
            if(len(head) = 4 AND [r[1] FOR r IN head] != repeat([mark], 4),
               'missing_comment_char', NULL),
            if(len(head) < 4, 'short_header', NULL),
            if(labelled AND len(declared_types) != width, 'type_count_mismatch', NULL),
            if(labelled AND NOT list_has_all(column_names, key_columns), 'unknown_key', NULL),
            if(labelled AND untyped, 'unknown_type', NULL)), 'bad_encoding') AS faults
    FROM headers
    LEFT JOIN (SELECT file_id, bool_or(spark_type IS NULL) AS untyped FROM declarations GROUP BY 1)
    USING (file_id)
),
readable AS (SELECT *, export_mode = 'FULL' AS is_full FROM audited WHERE faults = ''),
body AS (
    SELECT file_id, file_name, record_id, record_text, column_names,
           split(record_text, sep) AS fields,
           CASE WHEN record_text = '' THEN 'blank' WHEN record_text[1] = mark THEN 'comment'
                WHEN len(fields) > width THEN 'wide' ELSE 'row' END AS kind
    FROM records JOIN readable USING (file_id) WHERE record_id > header_end
),
raw_cells AS (
    SELECT declarations.*, file_name, record_id, nullif(fields[ordinal], '') AS v,
           split_part(v, '.', 1) AS whole, split_part(v, '.', 2) AS fraction
    FROM body JOIN declarations USING (file_id) WHERE kind = 'row'
),
-- typed_text spells each valid value in one way, and is null for an invalid one.
cells AS (
    SELECT
        * EXCLUDE (v, whole, fraction),
        v AS field_text,
        CASE
            WHEN spark_type = 'binary' THEN v
            WHEN spark_type = 'string' THEN if(length(v) > size, NULL, v)
            WHEN spark_type = 'boolean' AND v IN ('0', '1') THEN v
            WHEN spark_type LIKE '%int' AND v SIMILAR TO '[+-]?\d+' THEN CASE spark_type
                WHEN 'tinyint' THEN try_cast(v AS TINYINT)
                WHEN 'smallint' THEN try_cast(v AS SMALLINT)
                WHEN 'int' THEN try_cast(v AS INT)
                ELSE try_cast(v AS BIGINT) END::TEXT
            WHEN spark_type LIKE 'decimal%' AND v SIMILAR TO '[+-]?\d+(\.\d+)?'
            THEN regexp_extract_all(
                (try_cast(whole || rpad(fraction, places, '0') AS HUGEINT)
                 + if(fraction[places + 1] >= '5', if(v[1] = '-', -1, 1), 0))::TEXT,
                printf('^-?\d{1,%.0f}$', coalesce(size, 10)))[1]
            WHEN spark_type IN ('float', 'double')
                 AND v SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'
            THEN [(x + 0)::TEXT
                  FOR x IN [if(spark_type = 'float', try_cast(v AS FLOAT), try_cast(v AS DOUBLE))]
                  IF isfinite(x)][1]
            WHEN (spark_type = 'date' AND v SIMILAR TO '\d{4}-\d\d-\d\d'
                  OR spark_type LIKE 'timestamp%'
                     AND v SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                 AND v >= '0001' AND try_cast(v[:10] AS DATE) IS NOT NULL
            THEN v
        END AS typed_text,
        v IS NOT NULL AND typed_text IS NULL AS is_invalid
    FROM raw_cells
),
keyed_rows AS (
    SELECT file_id, record_id, bool_or(is_invalid) AS has_invalid,
           list(typed_text ORDER BY column_name) FILTER (key_position > 0) AS row_key,
           bool_or(is_invalid AND key_position > 0) IS TRUE AS has_invalid_key,
           list_count(row_key) < len(row_key) AS has_null_key
    FROM cells GROUP BY 1, 2
)
