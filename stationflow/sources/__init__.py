"""Sources and sinks: project tables, archive files, the reading store, feed extracts, result stores."""
