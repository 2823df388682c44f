"""Compare outlets by speed, sentiment and content reuse."""
