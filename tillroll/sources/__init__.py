"""Sources and sinks: Parquet tables, spreadsheet files, CSV/JSON exports, catalog and JDBC."""
