${plans/newest_records}
