WITH curated_feed AS (FROM business_changes), images AS (FROM @parts/last_images)
FROM @parts/overwritten_analysis
