"""Sales, stock and delivery reports, and the SQL views that expose them."""
