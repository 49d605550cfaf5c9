"""Decoders of raw inputs (API pages, JSON payloads, XML exports) into flat
rows, and connectors that land new raw inputs."""
