WITH RECURSIVE received(ben, kind, identifier) AS (
    SELECT ben, 'registration', ben_fcc_registration_number FROM raw_basic
    UNION
    SELECT ben, 'mailbox', billed_entity_email FROM raw_basic
), held AS (
    SELECT
        ben, kind,
        translate(trim(identifier, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS cleaned
    FROM received
    WHERE ben IS NOT NULL
), links AS (
    SELECT DISTINCT a.ben, b.ben AS other
    FROM held a
    JOIN held b USING (kind, cleaned)
    WHERE trim(cleaned, '0') <> ''
), reached AS (
    SELECT ben AS origin, ben FROM held
    UNION
    SELECT origin, other FROM reached JOIN links USING (ben)
)
SELECT ben, min(origin) AS group_ben, count(*) AS group_size FROM reached GROUP BY ben
