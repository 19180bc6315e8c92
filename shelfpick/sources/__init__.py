"""I/O for shop tables, log files, databases, published outputs and scratch files."""
