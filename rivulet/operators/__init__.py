"""DataFrame -> DataFrame transforms for app logs, change capture and the collector."""
