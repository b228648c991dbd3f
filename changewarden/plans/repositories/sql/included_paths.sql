-- Every include attribute with its path resolved, one component at a time.
WITH RECURSIVE resolving(attribute, remaining, resolved) AS (
    SELECT attribute, string_split(replace(attribute, '\', '/'), '/'), []::VARCHAR[]
    FROM (SELECT DISTINCT unnest(includes) AS attribute FROM parsed_changelogs)
    UNION ALL
    SELECT attribute, remaining[2:],
        CASE
            WHEN remaining[1] IN ('', '.') THEN resolved
            WHEN remaining[1] = '..' AND resolved[-1] <> '..' THEN resolved[:-2]
            ELSE list_append(resolved, remaining[1])
        END
    FROM resolving
    WHERE len(remaining) > 0
)
SELECT attribute, nullif(array_to_string(resolved, '/'), '') AS path
FROM resolving
WHERE len(remaining) = 0
