"""Sources and sinks: declared-schema scans, the token registry and table stores."""
