"""DataFrame operators: HTML extraction, queues, merges, reports, warehouse layers, weather series."""
