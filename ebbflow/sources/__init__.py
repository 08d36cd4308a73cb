"""Sources and sinks: input tables, landed JSON Lines, pinned schemas and snapshot tables."""
