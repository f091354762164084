"""Parse feed responses, raw documents and seed lines into typed rows."""
