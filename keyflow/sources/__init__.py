"""Readers for topic logs and the decoders that turn payloads into typed rows."""
