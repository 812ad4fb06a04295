SELECT * EXCLUDE (doc, texts, numerals, booleans)
FROM described_documents
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY station_cols DESC) = 1
