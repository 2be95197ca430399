SELECT *, upper(regexp_replace(diagnosis_code, '[ .]', '', 'g')) AS plain_code
FROM diagnosis_codes
WHERE plain_code <> ''
QUALIFY row_number() OVER (PARTITION BY plain_code ORDER BY diagnosis_code) = 1
