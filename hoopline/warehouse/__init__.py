"""Build the four normalised warehouse tables, validate their keys and load them."""
