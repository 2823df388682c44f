"""Storage, validation and change tracking for the raw crawl."""
