-- Each repository's URL without padding.
SELECT repo_id, trim(origin_url, (FROM white_space)) AS url FROM repos
