"""Column expressions shared by the reports; each returns a Spark ``Column`` (see ``columns``)."""
