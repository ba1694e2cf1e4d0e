-- The non-empty lines after the header of every loaded file; "numbers" are in the feed's column order.
WITH numbered AS (
    SELECT
        file_id, file_name, area_id, split, received_at, header, required,
        unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM ${delivered_files}
    WHERE status = 'loaded'
), picked AS (
    SELECT *, [string_split(line, ',')[list_position(header, name)] FOR name IN required] AS texts
    FROM numbered
    WHERE line_no > 1 AND line != ''
)
SELECT
    file_id, file_name, line_no, area_id, split, received_at,
    TRY_CAST(texts[1] AS TIMESTAMPTZ) AS ts,
    [TRY_CAST(nullif(text, 'NaN') AS DOUBLE) FOR text IN texts[2:]] AS numbers,
    len(string_split(line, ',')) = len(header)
        AND ts IS NOT NULL
        AND regexp_full_match(
            texts[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-](0\d|1[0-8]):[0-5]\d')
        AND list_bool_and([
            text IN ('', 'NaN')
                OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
            FOR text IN texts[2:]]) AS good
FROM picked
