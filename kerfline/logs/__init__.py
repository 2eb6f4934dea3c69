"""Parse, validate and load log lines that contain an envelope and an array of rows."""
