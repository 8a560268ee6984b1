"""Input readers, schema validation and output writers."""
