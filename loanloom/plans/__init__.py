"""The jobs that build the bronze, silver and gold tables and keep them up to date."""
