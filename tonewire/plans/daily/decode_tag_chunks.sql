WITH
tagged AS (SELECT * FROM token_annotations),
${tag_chunks}
SELECT * FROM tag_chunks
