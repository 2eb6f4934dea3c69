"""Broker messages: decoding their payloads and auditing their offsets."""
