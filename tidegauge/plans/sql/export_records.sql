-- uses: export_file_choice
-- The fields of every record of the chosen files; record 0 is the header.
WITH split AS (
    SELECT c.folder, stem, regexp_extract_all(
               regexp_replace(content, '^\x{FEFF}', ''), '(?:"(?:[^"]|"")*"?)?[^,\n]*?(?:,|\r?\n|$)'
           ) AS tokens
    FROM export_file_choice c JOIN export_files USING (file_id)
), parts AS (
    SELECT folder, stem, generate_subscripts(tokens, 1) AS place, regexp_extract(
               unnest(tokens), '^(?:(")((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|)$',
               ['quote', 'inside', 'rest', 'ending']
           ) AS part
    FROM split
), lined AS (
    SELECT *, count(*) FILTER (part.ending != ',') OVER (
               PARTITION BY folder, stem ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM parts
)
SELECT folder, stem, row_number() OVER (PARTITION BY folder, stem ORDER BY line) - 1 AS record_no,
       list(nullif(concat(replace(part.inside, '""', '"'), part.rest), '') ORDER BY place) AS fields
FROM lined
GROUP BY folder, stem, line
HAVING bool_or(part.quote = '"' OR part.rest != '' OR part.ending = ',')
