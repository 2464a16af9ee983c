"""Sources and sinks: delivered tables, CSV landing, listings, Silver, catalog, generators."""
