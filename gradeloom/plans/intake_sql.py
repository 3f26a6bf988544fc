"""DuckDB reference queries for `intake`."""

_WINDOWS_1252 = [
    ord(character) for character in bytes(range(256)).decode("cp1252", "replace")
]

LINE_FIELDS = rf"""
SELECT file_name, line_no, delivered_at,
       list_transform(
           regexp_extract_all(chr(9) || line, '\t("(?:[^"]|"")*"?[^\t]*|[^\t]*)', 1),
           lambda field: nullif(
               if(field[1] = '"',
                  replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field),
               '')) AS fields
FROM (
    SELECT *, array_to_string(list_transform(
                  regexp_extract_all(hex(line_bytes), '..'),
                  lambda byte: chr({_WINDOWS_1252}[('0x' || byte)::INTEGER + 1])), '') AS line
    FROM essay_lines)
"""

VALIDATED_LINES = f"""
SELECT *, CASE WHEN len(fields) <> 6 THEN 'wrong_fields'
               WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
               WHEN list_count([essay_id, essay_set, rater1_score, rater2_score, domain1_score])
                    < list_count(list_select(fields, [1, 2, 4, 5, 6])) THEN 'bad_number'
               WHEN domain1_score IS NULL THEN 'unscored'
               ELSE 'scored' END AS verdict
FROM (
    SELECT *, try_cast(digits[1] AS BIGINT) AS essay_id, try_cast(digits[2] AS INTEGER) AS essay_set,
           fields[3] AS essay, try_cast(digits[4] AS INTEGER) AS rater1_score,
           try_cast(digits[5] AS INTEGER) AS rater2_score, try_cast(digits[6] AS INTEGER) AS domain1_score
    FROM (SELECT *, list_transform(fields, lambda field: regexp_extract(field, '^[+-]?[0-9]+$')) AS digits
          FROM ({LINE_FIELDS}) WHERE line_no <> 1))
"""

VALID_LINES = (
    f"SELECT * FROM ({VALIDATED_LINES}) WHERE verdict IN ('scored', 'unscored')"
)

ESSAY_COLUMNS = "essay_id, essay_set, essay, rater1_score, rater2_score, domain1_score"

DELIVERED_ESSAYS = f"SELECT {ESSAY_COLUMNS} FROM ({VALID_LINES})"

DELIVERY_AUDIT = f"""
SELECT file_name, count(verdict) AS n_lines, count(*) FILTER (verdict = 'wrong_fields') AS n_wrong_fields,
       count(*) FILTER (verdict = 'missing_key') AS n_missing_key,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'unscored') AS n_unscored, count(*) FILTER (verdict = 'scored') AS n_scored
FROM (SELECT DISTINCT file_name FROM essay_lines) LEFT JOIN ({VALIDATED_LINES}) USING (file_name)
GROUP BY file_name
"""

DELIVERY_SCHEMAS = rf"""
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS place,
           unnest(fields) AS cell
    FROM ({LINE_FIELDS}))
SELECT file_name, place::INTEGER AS column_no, coalesce(head.cell, '') AS column_name,
       CASE WHEN count(body.cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(body.cell, '[+-]?\d+') AND try_cast(body.cell AS INTEGER) NOTNULL)
                THEN 'int'
            WHEN bool_and(regexp_full_match(body.cell, '[+-]?\d+') AND try_cast(body.cell AS BIGINT) NOTNULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(body.cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(body.cell) AS n_values
FROM (FROM cells WHERE line_no = 1) head
LEFT JOIN (FROM cells WHERE line_no <> 1 AND cell IS NOT NULL) body USING (file_name, width, place)
GROUP BY file_name, place, head.cell
"""

MERGED_ESSAYS = f"""
WITH winners AS (
    SELECT {ESSAY_COLUMNS} FROM ({VALID_LINES})
    QUALIFY row_number() OVER (
        PARTITION BY essay_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1),
changes AS (FROM winners EXCEPT SELECT {ESSAY_COLUMNS} FROM essays)
SELECT *, if(essay_id IN (SELECT essay_id FROM essays), 'updated', 'inserted') AS outcome FROM changes
UNION ALL
SELECT {ESSAY_COLUMNS}, 'unchanged' FROM essays ANTI JOIN changes USING (essay_id)
"""

LATEST_SUBMITTED_TEXTS = """
SELECT essay_id, essay_set, essay, length(essay)::INTEGER AS n_chars
FROM (FROM new_essays QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY revision DESC) = 1)
WHERE essay IS NOT NULL
"""
