-- Template ids as written.
SELECT DISTINCT template_id AS CVE_ID, CAST(1 AS INTEGER) AS Nuclei
FROM nuclei_templates
WHERE template_id IS NOT NULL
