-- The Unicode white space characters, as one text to trim with.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\s\v\x85\p{Z}]')
