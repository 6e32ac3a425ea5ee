SELECT employer_id, row_number() OVER (ORDER BY employer_id) AS position
FROM (SELECT DISTINCT employer_id FROM claims WHERE employer_id IS NOT NULL)
