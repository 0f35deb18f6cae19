"""Writers: path, partitioned path and table sinks, JSON-lines landing files, job and run logs."""
