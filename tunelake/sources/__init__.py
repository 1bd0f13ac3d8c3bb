"""Sources and sinks: the catalogue, raw song files and saved service replies."""
