SELECT * EXCLUDE (station_cols, doc, texts, numerals, booleans)
FROM parsed_documents
