"""I/O for the crawl, other input tables, result sinks and scratch space."""
