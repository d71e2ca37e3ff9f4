"""Reading raw files, conforming them to declared schemas, and the catalog layers tables are published to."""
