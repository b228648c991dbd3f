-- Scrubbed steps with the pieces that their texts are made of.
SELECT s.*, duration_text,
    if(status = 'PASSED', '✔', '✘') AS mark,
    CASE WHEN status = 'FAILED' THEN nullif(error, '') END AS failure
FROM scrubbed_steps AS s JOIN duration_texts ON ms = duration_ms
