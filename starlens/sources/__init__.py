"""Sources and sinks: declared schemas, typed reads, clustered writes, JSON export and
atomic publishing of table sets."""
