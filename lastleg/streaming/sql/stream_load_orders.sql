${quality/first_valid_records}
