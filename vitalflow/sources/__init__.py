"""Sources and sinks: landed tables, export documents, archives and stored tables."""
