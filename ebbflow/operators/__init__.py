"""DataFrame operators for change feeds: reduction, upsert, history, quality and synthesis."""
