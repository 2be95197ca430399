SELECT claim_id, c.diagnosis_code, d.diagnosis_code AS matched_code, description, chapter, is_chronic
FROM claims c LEFT JOIN {{diagnoses}} d ON plain_code = upper(regexp_replace(c.diagnosis_code, '[ .]', '', 'g'))
