"""Column functions: dates, calendar encodings, report formatting and statistics."""
