"""Table sources and sinks: declared schemas, text exports and atomic stores."""
