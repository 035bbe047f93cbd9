SELECT row_id,
       coalesce((SELECT min(reason_code) FROM reason_codes WHERE phrase = clean_reason), 16)
           AS reason_code
FROM ({{clean_reason}})
