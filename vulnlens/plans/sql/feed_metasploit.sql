-- Every module reference that starts with CVE-.
SELECT DISTINCT ref AS CVE_ID, CAST(1 AS INTEGER) AS Metasploit_Module
FROM (SELECT unnest("references") AS ref FROM msf_modules)
WHERE starts_with(ref, 'CVE-')
