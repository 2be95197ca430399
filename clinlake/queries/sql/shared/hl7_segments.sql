WITH segments AS (
    SELECT message_id, received_ts, generate_subscripts(parts, 1) AS segment_no, unnest(parts) AS segment
    FROM (SELECT *, regexp_split_to_array(payload, '[\r\n]') AS parts FROM hl7_messages WHERE starts_with(payload, 'MSH|^~\&|'))
),
decoded AS (
    SELECT message_id, received_ts, segment_no, left(segment, 4) AS kind, list_transform(
        string_split(segment, '|')[CASE WHEN segment LIKE 'MSH|%' THEN 1 ELSE 2 END:],
        lambda field: list_transform(
            string_split(split_part(field, '~', 1), '^'),
            lambda component: nullif(array_to_string(list_transform(
                regexp_extract_all(component, '\\[FSTRE]\\|[^\\]+|\\'),
                lambda t: CASE t WHEN '\F\' THEN '|' WHEN '\S\' THEN '^' WHEN '\T\' THEN '&'
                                 WHEN '\R\' THEN '~' WHEN '\E\' THEN '\' ELSE t END
            ), ''), '')
        )
    ) AS f
    FROM segments
)
SELECT *, list_transform(f, lambda c: CASE
    WHEN regexp_full_match(c[1], '[0-9]{8}([0-9]{4}([0-9]{2})?)?([+-]([01][0-9]|2[0-3])[0-5][0-9])?')
    THEN try_strptime(rpad(regexp_extract(c[1], '^[0-9]+'), 14, '0'), '%Y%m%d%H%M%S') - to_minutes(
        CASE c[1][-5] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * (c[1][-4:-3]::INT * 60 + c[1][-2:]::INT)
    )
END) AS times
FROM decoded
