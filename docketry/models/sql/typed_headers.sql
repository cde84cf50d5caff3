WITH converted AS (
    SELECT
        application_number,
        [funding_year, created_datetime, certified_datetime, last_modified_datetime,
         allowable_contract_date, latitude, longitude, number_of_eligible_entities,
         state_or_local_restrictions] AS received,
        list_transform(
            [funding_year, number_of_eligible_entities],
            lambda v: CASE WHEN regexp_full_match(v, ' *[0-9]{1,9} *') THEN v::INTEGER END
        ) AS counts,
        list_transform(
            [created_datetime, certified_datetime, last_modified_datetime, allowable_contract_date],
            lambda v: CASE
                WHEN v >= '0001' AND regexp_full_match(
                    v, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3})?'
                )
                THEN try_cast(v AS TIMESTAMP)
            END
        ) AS moments,
        list_transform(
            [latitude, longitude],
            lambda v: CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN v::DOUBLE END
        ) AS degrees,
        CASE lower(state_or_local_restrictions) WHEN 'yes' THEN true WHEN 'no' THEN false END
            AS flag
    FROM {{preferred_headers}}
)
SELECT
    application_number,
    counts[1] AS funding_year,
    moments[1] AS created_datetime,
    moments[2] AS certified_datetime,
    moments[3] AS last_modified_datetime,
    moments[4]::DATE AS allowable_contract_date,
    degrees[1] AS latitude,
    degrees[2] AS longitude,
    counts[2] AS number_of_eligible_entities,
    flag AS state_or_local_restrictions,
    (
        len(list_filter(received, lambda v: v <> ''))
        - list_count(counts) - list_count(moments) - list_count(degrees) - list_count([flag])
    )::INTEGER AS failed_casts
FROM converted
