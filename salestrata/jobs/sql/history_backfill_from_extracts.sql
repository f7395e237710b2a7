SELECT * FROM extract_stretches
