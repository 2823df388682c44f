"""Entity rankings, co-occurrence networks and gazetteer maintenance."""
