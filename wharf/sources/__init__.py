"""Reading a landing zone: file manifests, line and record counts, CSV dialects, the crawl."""
