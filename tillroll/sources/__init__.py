"""I/O for input tables, scratch space, versioned tables and the warehouse."""
