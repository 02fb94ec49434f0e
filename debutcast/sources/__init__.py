"""Schema definitions, CSV readers and the warehouse tables that jobs read and write."""
