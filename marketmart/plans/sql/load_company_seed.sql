WITH split AS (
    SELECT line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS parts
    FROM company_csv
    WHERE line_text <> 'symbol,company_name,sector,industry,market_cap_tier'
),
records AS (
    SELECT [
        nullif(
            replace(regexp_extract(part, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(part, '^"(?:[^"]|"")*"', ''),
            ''
        )
        FOR part IN parts
    ] AS fields
    FROM split
    WHERE len(parts) = 5 AND array_to_string(parts, ',') = line_text
)
SELECT fields[1] AS symbol, fields[2] AS company_name, fields[3] AS sector,
    fields[4] AS industry, fields[5] AS market_cap_tier
FROM records
