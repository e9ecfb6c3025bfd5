-- Quarantined records with the first validation rule they break.
SELECT source_file, line_no, reason, line FROM validated WHERE reason IS NOT NULL
