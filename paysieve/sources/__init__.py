"""Sources and sinks: input tables, source CSV files, CSV checkpoints and output tables."""
