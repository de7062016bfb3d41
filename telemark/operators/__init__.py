"""DataFrame-to-DataFrame jobs over messages, events and catalog metadata."""
