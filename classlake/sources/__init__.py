"""Table loading, declared schemas and storage of job outputs."""
