"""Sources and sinks: table readers, landing-file loaders and database export."""
