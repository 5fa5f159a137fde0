"""Sources and sinks: declared-schema table reads, workbook ingest and dataset writers."""
