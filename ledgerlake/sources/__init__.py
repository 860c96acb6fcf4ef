"""Sources and sinks: extract readers, file readers and the table warehouse."""
