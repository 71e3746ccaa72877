SELECT * FROM business_changes WHERE change_action = 'INSERT'
