"""Sources and sinks: warehouse tables, file-backed topics and partitioned writes."""
