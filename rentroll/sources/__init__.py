"""Data sources and sinks: input files, the warehouse and exports."""
