-- Listing of the landing folders with names not ending in .csv rejected.
SELECT file_path, folder, file_name, size_bytes, modified_at,
  CASE WHEN NOT suffix(file_name, '.csv') THEN 'suffix' END AS reject_reason
FROM report_files
