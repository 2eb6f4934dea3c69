"""Build, timestamp, profile and maintain collections of JSON documents."""
