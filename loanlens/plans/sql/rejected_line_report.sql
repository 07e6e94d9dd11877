SELECT file_id, byte_offset, reason, CASE WHEN reason = 'bad_value' THEN misfit END AS bad_column, line
FROM {{_judged_lines}}
WHERE reason IS NOT NULL
