WITH trimmed AS (
    SELECT row_id,
           regexp_replace(coalesce(reason, 'nan'),
                          '\A[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS reason
    FROM attempts
)
SELECT row_id, replace(regexp_replace(reason, ' +', ' ', 'g'), ';', '') AS clean_reason FROM trimmed
