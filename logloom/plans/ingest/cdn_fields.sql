-- Each CDN line as a list of unquoted fields, in which '-' and '' are null.
SELECT *, [
    nullif(nullif(if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell), '-'), '')
    FOR cell IN if(contains(line, '"'),
                   regexp_extract_all(line || E'\t', '("(?:[^"]|"")*"|[^\t]*)\t', 1), split(line, E'\t'))
] AS f
FROM cdn_records
