-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH names AS (
    SELECT DISTINCT
        billed_entity_state, billed_entity_zip, billed_entity_name AS name,
        translate(
            regexp_replace(trim(billed_entity_name, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS cleaned
    FROM raw_basic
), pairs AS (
    SELECT
        billed_entity_state, billed_entity_zip,
        a.name AS name_a, b.name AS name_b, a.cleaned AS cleaned_a, b.cleaned AS cleaned_b,
        array_to_string(list_distinct(string_split(a.cleaned || b.cleaned, '')), '') AS alphabet,
        (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes(code)) AS single_bytes
    FROM names a
    JOIN names b USING (billed_entity_state, billed_entity_zip)
    WHERE a.name < b.name
)
SELECT
    billed_entity_state, billed_entity_zip, name_a, name_b,
    levenshtein(
        translate(cleaned_a, alphabet, single_bytes), translate(cleaned_b, alphabet, single_bytes)
    )::INTEGER AS edits
FROM pairs
WHERE edits <= 2
