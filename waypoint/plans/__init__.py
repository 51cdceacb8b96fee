"""Report plans: each function takes the journey tables and returns a lazy DataFrame."""
