SELECT * EXCLUDE (raw, valid) FROM judged_inventory_rows WHERE valid
