${extracts/database_inventory}
