"""Sources: landed tables, CSV downloads and JSON response pages."""
