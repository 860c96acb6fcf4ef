-- Raw settlement-report headers and the prefixed column names they normalize to.
WITH raw AS (
    SELECT DISTINCT unnest(string_split(line, chr(9))) AS raw_name FROM pj_settlement_lines WHERE line_no = 5
)
SELECT raw_name, 'AT15_' || regexp_replace(replace(upper(raw_name), ' ', '_'), '[^A-Za-z0-9_]', '', 'g') AS normalized
FROM raw
