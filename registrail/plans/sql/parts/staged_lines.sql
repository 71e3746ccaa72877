-- The lines of the files now in the stage.
SELECT * FROM @parts/upload_lines
WHERE upload_id IN (SELECT upload_id FROM @parts/latest_uploads)
