"""SQL access to the stored tables: registered views and read-only ad-hoc queries."""
