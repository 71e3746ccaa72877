WITH curated_feed AS (FROM business_changes WHERE change_action = 'INSERT'),
     images AS (FROM @parts/last_images)
SELECT * EXCLUDE (outcome) FROM @parts/overwritten_analysis
