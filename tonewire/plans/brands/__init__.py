"""Brand coverage and sentiment reports."""
