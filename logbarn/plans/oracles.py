"""Reference SQL (DuckDB dialect) for results that plain SQL over the landed tables can state."""

#: Every landed line with a comma, white space, '}' and white space at its end replaced by '}'.
REPAIR_TRAILING_COMMAS_SQL = """
SELECT source_file, line_no, regexp_replace(line, ',\\s*\\}\\s*$', '}') AS line
FROM log_lines
"""
