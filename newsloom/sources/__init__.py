"""Reading and writing: file formats, declared schemas, stored tables and scratch space."""
