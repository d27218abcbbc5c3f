"""Output sinks: warehouse tables, CSV exports and relational databases."""
