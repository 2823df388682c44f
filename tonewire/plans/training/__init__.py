"""Jobs that train models on labelled headlines and crawl data."""
