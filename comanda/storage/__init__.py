"""Storage layer: warehouse tables in the Spark catalog and shared scratch directories."""
