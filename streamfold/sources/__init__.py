"""Record sources and sinks: topic logs, tables, keyed JSON topic folders."""
