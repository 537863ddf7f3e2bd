"""Data sources and sinks: input files, the rate service, the warehouse and the database."""
