WITH /*units*/
SELECT lau_id, lau_name, gtype AS geometry_type, reasons FROM unit_checks
