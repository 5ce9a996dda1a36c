SELECT * EXCLUDE (check_name) FROM ${staged_faults} WHERE check_name = 'not_null'
