"""Reading landed data and writing warehouse tables."""
