"""Reading the journey tables and writing dashboard feeds."""
