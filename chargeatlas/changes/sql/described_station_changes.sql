WITH charging_station AS (SELECT DISTINCT * FROM charging_station_changes)
SELECT * EXCLUDE (doc, texts, numerals, booleans) FROM ${described_documents}
