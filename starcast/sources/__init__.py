"""Input readers, intermediate table storage and output sinks."""
