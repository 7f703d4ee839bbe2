"""End-to-end reporting and ingestion jobs that take input and output directories."""
