-- Landed files with record counts, byte sizes and modification times.
SELECT file_path, count(*) AS records, CAST(sum(octet_length(encode(body)) + 1) AS BIGINT) AS bytes, max(file_modified) AS modified
FROM landing_record GROUP BY file_path
