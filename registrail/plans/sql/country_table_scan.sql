SELECT 'UG_DATA' AS table_name, * EXCLUDE (country) FROM businesses WHERE country = 'UG'
