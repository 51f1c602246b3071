"""Row-level operators: exact positions, duplicates, set differences, profiles and schema checks."""
