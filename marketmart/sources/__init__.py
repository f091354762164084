"""I/O for input tables, the raw zone, warehouse tables, the catalog and JDBC."""
