SELECT postal_code, * EXCLUDE (postal_code)
FROM locations QUALIFY entry_id = max(entry_id) OVER (PARTITION BY postal_code)
