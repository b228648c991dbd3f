-- Each build file after the release plugin has been given its JDBC dependency.
WITH poms AS (
    SELECT r.repo_id, content AS pom,
        list_filter(
            regexp_extract_all(content, '(?s)<plugin>.*?</plugin>'),
            lambda b: contains(b, 'example.dbtools') AND contains(b, 'schema-release-plugin')
        )[1] AS block,
        repeat(' ', 8) AS margin,
        concat_ws(
            chr(10),
            repeat(' ', 10) || '<dependency>',
            repeat(' ', 12) || '<groupId>org.postgresql</groupId>',
            repeat(' ', 12) || '<artifactId>postgresql</artifactId>',
            repeat(' ', 12) || '<version>42.7.4</version>',
            repeat(' ', 10) || '</dependency>',
            margin || '</dependencies>'
        ) AS addition
    FROM repos AS r LEFT JOIN repo_files AS f ON f.repo_id = r.repo_id AND rel_path = 'pom.xml'
)
SELECT repo_id,
    CASE
        WHEN pom IS NULL THEN 'no_pom'
        WHEN block IS NULL THEN 'no_plugin'
        WHEN contains(block, 'org.postgresql') THEN 'present'
        WHEN contains(block, '<dependencies>') AND NOT contains(block, '</dependencies>')
            THEN 'malformed'
        ELSE 'injected'
    END AS pom_state,
    CASE
        WHEN pom_state <> 'injected' THEN pom
        ELSE pom[:instr(pom, block) - 1]
            || CASE
                WHEN contains(block, '<dependencies>')
                    THEN regexp_replace(block, '</dependencies>', addition)
                ELSE replace(
                    block,
                    '</plugin>',
                    concat_ws(chr(10), margin || '<dependencies>', addition, margin || '</plugin>')
                )
            END
            || pom[instr(pom, block) + length(block):]
    END AS content
FROM poms
